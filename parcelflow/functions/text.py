"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_token(c: Column | str) -> Column:
    """Status token: outer spaces (U+0020 only) removed, then lower-cased.

    Tabs and other white space are kept, so ``"test\\t"`` is not ``"test"``.
    """
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def title_case(c: Column | str) -> Column:
    """Trim spaces, then capitalise each space-separated word and lower-case the rest.

    Only spaces split words, so ``o'neil`` becomes ``O'neil`` and tabs stay.
    NULL stays NULL.
    """
    return F.initcap(F.trim(F.col(c) if isinstance(c, str) else c))
