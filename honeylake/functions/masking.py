"""Address masking for investigator views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every dotted quad a.b.c.d becomes a.b.x.x; other IPv6 text is unchanged.
_QUAD = r"(\d+)\.(\d+)\.\d+\.\d+"


def mask_address(ip: Column) -> Column:
    return F.regexp_replace(ip, _QUAD, "$1.$2.x.x")
