"""Text cleaning expressions.

``normalize_text`` folds free text (city names, statuses, payment types,
category names) to one comparable spelling. The steps and their order are
fixed: trim, collapse white space, Unicode NFKD compatibility decomposition,
removal of every character with a non-zero canonical combining class, then
lower case. Because white space is handled before the decomposition, a
spacing accent such as U+00B4 turns into a space plus a mark, so
``"d\\u00b4Oeste"`` becomes ``"d oeste"``; the result is therefore not always
idempotent.

White-space handling stays in the JVM. Spark has no NFKD function, so the
decomposition runs in a vectorised (Arrow) pandas UDF that processes whole
batches and returns pure-ASCII values without decomposing them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions._cols import as_column

# The characters Python's ``str.isspace`` (and so the ``\s`` class of its
# ``re`` module) treats as white space, written as a Java regex class: tab,
# line feed, vertical tab, form feed, carriage return, the information
# separators U+001C-U+001F, space, next line, no-break space, ogham space
# mark, the en quad to hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_whitespace(col) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    c = as_column(col).cast("string")
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def squeeze_whitespace(col) -> Column:
    """Collapse each run of Unicode white space to one space and trim.

    Case, accents and punctuation are untouched; blank text gives ``''``.
    """
    c = as_column(col).cast("string")
    return F.trim(F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " "))


def _make_fold_udf(lower: bool):
    # Built inside a function so the UDF is pickled by value and Python
    # workers do not need this package on their path.
    import pandas as pd

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata

        normalize = unicodedata.normalize
        combining = unicodedata.combining

        def one(text):
            if text is None:
                return None
            if not text.isascii():
                text = "".join(ch for ch in normalize("NFKD", text) if not combining(ch))
            return text.lower() if lower else text

        return values.map(one)

    return F.pandas_udf(fold, "string")


_FOLD_UDFS = {}


def _fold_udf(lower: bool):
    if lower not in _FOLD_UDFS:
        _FOLD_UDFS[lower] = _make_fold_udf(lower)
    return _FOLD_UDFS[lower]


def fold_accents(col) -> Column:
    """NFKD-decompose and drop combining marks; case and spacing stay.

    ``"\\u00f3timo"`` gives ``"otimo"``, ``"\\u00ba"`` gives ``"o"``, a spacing
    acute gives a space; letters without a decomposition (``\\u00df``,
    ``\\u0142``, ``\\u0111``) and emoji stay. Folding twice equals folding once.
    """
    return _fold_udf(False)(as_column(col).cast("string"))


def normalize_text(col) -> Column:
    """Trim, collapse white space, fold accents and lower-case; NULL stays NULL."""
    return _fold_udf(True)(squeeze_whitespace(col))
