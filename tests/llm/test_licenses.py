import math
import random
import re
from collections import Counter
from itertools import pairwise
from textwrap import fill, indent

import pytest

from saleroom.llm import license_templates as wordings
from saleroom.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from saleroom.llm.licenses import (
    MIN_SIMILARITY,
    UNRECOGNISED,
    TemplateMatcher,
    scan_licenses,
)
from tests.llm.made_up import (
    LONG_TEXT,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
# A synthetic copyright line for the tests.
COPYRIGHT = "Copyright (c) 2020 Example Makers. All rights reserved."


@pytest.fixture(scope="module")
def matcher():
    return TemplateMatcher(TEMPLATES, MIN_SIMILARITY)


def as_header(*paragraphs):
    return (
        indent(
            "\n\n".join(fill(" ".join(paragraph.split())) for paragraph in paragraphs),
            "# ",
            bool,
        )
        + "\nimport os\n"
    )


def terms(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return Counter([*words, *pairwise(words)])


@pytest.mark.parametrize(
    "text, expected",
    [
        (as_header(COPYRIGHT, wordings.APACHE_HEADER), "Apache-2.0"),
        (as_header(COPYRIGHT, wordings.MIT_GRANT.replace("Software", "Widget")), "MIT"),
        (
            as_header(COPYRIGHT, wordings.BSD_TWO_CLAUSES, wordings.BSD_DISCLAIMER),
            "BSD-2-Clause",
        ),
        (
            as_header(
                wordings.BSD_TWO_CLAUSES,
                wordings.BSD_THIRD_CLAUSE,
                wordings.BSD_DISCLAIMER,
            ),
            "BSD-3-Clause",
        ),
        (
            as_header(wordings.GNU_HEADER.format("GNU General Public License", 2)),
            "GPL-2.0",
        ),
        (
            as_header(
                wordings.GNU_HEADER.format("GNU Lesser General Public License", 3)
            ),
            "LGPL-3.0",
        ),
        ("// SPDX-License-Identifier: MPL-2.0\nint main() {}", "MPL-2.0"),
        (
            f"{generate_text(1)} Released under the MIT licence. {generate_text(2)}",
            "MIT",
        ),
        (f"{LONG_TEXT}\nLicensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        (
            "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 License.",
            "CC-BY-SA-3.0",
        ),
        ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
        ("Licensed under the Apache License, Version 2.", "Apache-2.0"),
        ("Released under the GNU General Public License, version 3.0.", "GPL-3.0"),
        (
            as_header(
                COPYRIGHT, wordings.GNU_HEADER.format("GNU General Public License", 1)
            ),
            UNRECOGNISED,
        ),
        (
            "This file is distributed under the terms of the Mozilla Public License, Version 1.1.",
            "MPL-1.1",
        ),
        (
            "This file is distributed under the terms of the GNU Free Documentation License, Version 1.2.",
            UNRECOGNISED,
        ),
        (
            as_header(
                wordings.GNU_HEADER.format("GNU Library General Public License", 2)
            ),
            "LGPL-2.0",
        ),
        (COPYRIGHT, RIGHTS_RESERVED),
        ("Mit. Komm mit. By nd sa.", None),
        ("We wondered for a while whether the MIT License would suit a bakery.", None),
        ("This file is distributed under the terms of\nthe Teapot License.", None),
    ],
    ids=lambda value: value if value is None or len(value) < 32 else "text",
)
def test_detects_notices_at_any_position_and_ignores_mentions(matcher, text, expected):
    assert matcher.match(text.encode(), False)[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    # Synthetic license notices for this test.
    [
        ("This library is licensed under the MIT License.", "MIT"),
        (f"{COPYRIGHT} This library is distributed under the MIT License.", "MIT"),
        (
            "# Our little parser is proudly released\n# under the Apache License, Version 2.0 by us all.",
            "Apache-2.0",
        ),
        (
            "These holiday photos are licensed under CC BY-NC-SA 4.0 by their makers.",
            "CC-BY-NC-SA-4.0",
        ),
        (
            "These holiday photos are licensed under CC BY-NC-SA 2.5 by their makers.",
            UNRECOGNISED,
        ),
        (
            "Our parser is licensed under the MIT License or the Apache License, Version 2.0, as you like.",
            UNRECOGNISED,
        ),
        ("This library is not licensed under the MIT License.", UNRECOGNISED),
        ("I read a copy of the MIT License yesterday on the train.", None),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
        (
            "(SPDX-License-Identifier: (GPL-2.0+ WITH Font-exception) or mit)",
            "(GPL-2.0 WITH Font-exception) OR MIT",
        ),
        (
            "SPDX-License-Identifier: MIT OR ISC\nSPDX-License-Identifier: MPL-2.0",
            "(MIT OR ISC) AND MPL-2.0",
        ),
        ("SPDX-License-Identifier: MIT-0", UNRECOGNISED),
        ("SPDX-License-Identifier: Zlib", UNRECOGNISED),
    ],
)
def test_detects_notices_with_extra_words(matcher, text, expected):
    assert matcher.match(text.encode(), False)[0] == expected


def test_file_with_verbose_or_ambiguous_notice_does_not_inherit_license(spark, scratch):
    texts = [
        APACHE,
        "This library is licensed under the MIT License.",
        f"This library is not {APACHE}",
        "print()",
    ]
    rows = [
        (doc_id, "repo", f"{doc_id}.py" if doc_id else "LICENSE", text)
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(
        scan_licenses(spark.createDataFrame(rows, SCHEMA), scratch),
        "doc_id",
        "license",
        "origin",
    ) == [
        *[(0, "Apache-2.0", "own"), (1, "MIT", "own")],
        *[(2, UNRECOGNISED, "own"), (3, "Apache-2.0", "inherited")],
    ]


def test_each_template_matches_its_own_license(matcher):
    for license_id, texts in TEMPLATES.items():
        assert {matcher.match(text.encode(), True)[0] for text in texts} == {license_id}


def test_pruned_sparse_search_matches_dense_cosine_similarity(matcher):
    doc_freq = Counter(
        term for texts in TEMPLATES.values() for term in set().union(*map(terms, texts))
    )

    def compute_tfidf_vector(text):
        idf = {
            term: 0.5 + math.log((len(TEMPLATES) + 1) / max(doc_freq[term], 1))
            for term in terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    texts = [text for variants in TEMPLATES.values() for text in variants]
    template_vectors = list(map(compute_tfidf_vector, texts))
    rng = random.Random(0)
    match_count = 0
    for text in texts * 2:
        perturbed_text = " ".join(
            word for word in re.findall(r"\w+", text) if rng.random() < 0.85
        )
        vector = compute_tfidf_vector(perturbed_text)
        max_similarity = max(
            sum(weight * template.get(term, 0) for term, weight in vector.items())
            for template in template_vectors
        )
        assert matcher.match(perturbed_text.encode(), False)[1] == (
            pytest.approx(max_similarity) if max_similarity >= MIN_SIMILARITY else None
        )
        match_count += max_similarity >= MIN_SIMILARITY
    assert 0.3 < match_count / (2 * len(texts)) < 0.9


def test_detects_all_corpus_notices_without_false_positives(matcher, corpus):
    licenses_by_keyword = {
        "MIT Lic": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    licenses_by_keyword["rights"] = RIGHTS_RESERVED
    expected = [
        next(
            (
                license_id
                for keyword, license_id in licenses_by_keyword.items()
                if keyword in row["text"]
            ),
            None,
        )
        for row in corpus.values()
    ]
    assert [
        matcher.match(row["text"].encode(), False)[0] for row in corpus.values()
    ] == expected
    assert set(expected) == {None, *licenses_by_keyword.values()}


def test_files_inherit_from_nearest_license_file_in_same_repo(
    spark, scratch, no_broadcasts
):
    expected_by_file = {
        ("one", "LICENSE", wordings.MIT_GRANT): ("MIT", "LICENSE", "own"),
        ("one", "main.py", "print()"): ("MIT", "LICENSE", "inherited"),
        ("one", "src/deep/down/a.py", None): ("MIT", "LICENSE", "inherited"),
        ("one", "src/own.py", APACHE): ("Apache-2.0", "src/own.py", "own"),
        ("one", "src/license.py", "print()"): ("MIT", "LICENSE", "inherited"),
        ("one", "lib/COPYING.txt", APACHE): ("Apache-2.0", "lib/COPYING.txt", "own"),
        ("one", "lib/LICENSE", APACHE): ("Apache-2.0", "lib/LICENSE", "own"),
        ("one", "/lib//x/b.py", ""): ("Apache-2.0", "lib/COPYING.txt", "inherited"),
        ("one", "library/c.py", ""): ("MIT", "LICENSE", "inherited"),
        ("one", "lib/odd/Licence.md", "Ask us first."): (
            UNRECOGNISED,
            "lib/odd/Licence.md",
            "own",
        ),
        ("one", "lib/odd/d.py", ""): (UNRECOGNISED, "lib/odd/Licence.md", "inherited"),
        ("two", "lib/e.py", ""): (None, None, "none"),
    }
    scanned_df = scan_licenses(
        spark.createDataFrame(
            [(doc_id, *file) for doc_id, file in enumerate(expected_by_file)], SCHEMA
        ),
        scratch,
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            scanned_df, "doc_id", "license", "license_path", "origin"
        )
    ] == list(expected_by_file.values())


def test_edge_case_rows(spark, scratch):
    rows = [
        (1, None, "LICENSE", MIT),
        (2, None, "a", LONG_TEXT),
        (2, None, "a", LONG_TEXT),
        (3, None, None, ""),
    ]
    rows += [
        (4, "r", None, APACHE),
        (5, "r", "LICENSE", None),
        (6, None, "", ""),
        (None, None, None, None),
    ]
    scanned_df = scan_licenses(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA)), scratch
    )
    assert collect_sorted_tuples(scanned_df, "doc_id", "license") == [
        *[(None, None), (1, "MIT"), (2, "MIT"), (2, "MIT"), (3, None)],
        *[(4, "Apache-2.0"), (5, UNRECOGNISED), (6, "MIT")],
    ]


def test_empty_input(spark, scratch):
    assert scan_licenses(spark.createDataFrame([], SCHEMA), scratch).isEmpty()
