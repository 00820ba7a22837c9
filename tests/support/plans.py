"""Helpers for inspecting physical plans."""

import io
import re
from contextlib import redirect_stdout


def get_formatted_plan(df):
    """Return the formatted physical plan with expression IDs stripped from column names."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())
