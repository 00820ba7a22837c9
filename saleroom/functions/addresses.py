"""Binary encoding that halves the size of account addresses, since shuffle compression does not shrink hex strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, substr, substring, unhex, when

from saleroom.functions.text_forms import is_full_match

_HEX, _TEXT = b"x", b"t"


def packed(address: Column) -> Column:
    """Encode an address as tagged binary: hex-decoded if it is lower-case hex, otherwise its UTF-8 bytes."""
    packed_hex = concat(lit(_HEX), unhex(substr(address, lit(3))))
    packed_text = concat(lit(_TEXT), address.cast("binary"))
    return when(is_full_match(address, "0x(?:[0-9a-f]{2})++"), packed_hex).otherwise(
        packed_text
    )


def unpacked(address: Column) -> Column:
    """Decode a `packed` address back to its original string."""
    payload = substr(address, lit(2))
    hex_string = concat(lit("0x"), lower(F.hex(payload)))
    return when(substring(address, 1, 1) == lit(_HEX), hex_string).otherwise(
        payload.cast("string")
    )
