"""Seeded pseudo-random numbers derived from data, identical on every engine.

A draw is the first 8 hex digits of the MD5 of a ``':'``-joined text, read as
an unsigned integer and divided by 2**32.  Because it depends only on the row's
own identifiers, results never change with partitioning, retries or input order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_uniform(*parts: Column | str | int) -> Column:
    """Uniform draw in [0, 1) from the MD5 of the parts joined by ``':'``."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("long") / F.lit(TWO_POW_32)


def python_md5_uniform(*parts: object) -> float:
    """The same draw as :func:`md5_uniform`, for parameter-only schedules computed up front."""
    text = ":".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / TWO_POW_32
