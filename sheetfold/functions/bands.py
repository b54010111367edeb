"""Age bands: split labels, derive numeric bounds, and roll fine bands up to harmonised ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfold.functions.cells import as_col, to_double

# The seven harmonised age bands, in their declared order (code 1 to 7).
AGE_BANDS = ("<1", "1-14", "15-44", "45-64", "65-74", "75-84", "85<")

# The genders of the age-and-gender blocks, in their declared order.
GENDERS = ("Men", "Women")

# Upper bounds closing bands 2 to 6; an upper bound of exactly 1 is band 1, above 84 is band 7.
BAND_BREAKS = (1, 14, 44, 64, 74, 84)

# Labels used by the 2010-2019 releases that differ from the harmonised ones.
AGE_RECODE = {"Under 1 year": "<1", "01-14": "1-14", "85+": "85<"}

# A lower bound of exactly this value marks the open-ended top band of the fine 2020 bands.
OPEN_BAND_LOWER = 90.0

# The age labels each release era is expected to show, in sheet order.
AGE_LABELS_TO_2019 = ("Under 1 year", "01-14", "15-44", "45-64", "65-74", "75-84", "85+")
FINE_AGE_LABELS_2020 = ("<1", "1-4", "5-9", "10-14", "15-19", "20-24", "25-29", "30-34",
                        "35-39", "40-44", "45-49", "50-54", "55-59", "60-64", "65-69",
                        "70-74", "75-79", "80-84", "85-89", "90+")

# Runs of characters that are not ASCII letters or digits separate the pieces of a label.
LABEL_SEPARATOR = "[^A-Za-z0-9]+"


def split_label(label) -> tuple[Column, Column]:
    """First and second piece of a band label; missing pieces are null, edge separators give ''."""
    parts = F.split(as_col(label), LABEL_SEPARATOR)
    return F.get(parts, 0), F.get(parts, 1)


def band_bounds(label, open_at: float = OPEN_BAND_LOWER) -> tuple[Column, Column]:
    """Numeric lower and upper bound of a label; a lower bound equal to ``open_at`` closes at itself."""
    lower_text, upper_text = split_label(label)
    lower = to_double(lower_text)
    upper = F.when(lower == F.lit(open_at), F.lit(open_at)).otherwise(to_double(upper_text))
    return lower, upper


def band_code(upper, breaks=BAND_BREAKS) -> Column:
    """Code of the band an upper bound falls in: exactly the first break is 1, then (b_i, b_i+1]."""
    u = as_col(upper)
    expr = F.when(u == F.lit(float(breaks[0])), F.lit(1))
    for code, (lo, hi) in enumerate(zip(breaks, breaks[1:]), start=2):
        expr = expr.when((u > F.lit(float(lo))) & (u <= F.lit(float(hi))), F.lit(code))
    return expr.when(u > F.lit(float(breaks[-1])), F.lit(len(breaks) + 1))


def code_label(code, labels=AGE_BANDS) -> Column:
    """The declared label of a 1-based code; unknown or null codes give null."""
    return F.get(F.array(*[F.lit(x) for x in labels]), as_col(code) - 1)


def label_level(label, labels=AGE_BANDS) -> Column:
    """1-based position of a label in the declared order, null if it is not one of them."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), as_col(label))
    return F.when(pos > 0, pos.cast("int"))


def recode_age(label, mapping=AGE_RECODE) -> Column:
    """Map the older release labels to the harmonised ones; other labels pass through."""
    c = as_col(label)
    items = list(mapping.items())
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for old, new in items[1:]:
        expr = expr.when(c == F.lit(old), F.lit(new))
    return expr.otherwise(c)


def fine_band_code(label, breaks=BAND_BREAKS, open_at: float = OPEN_BAND_LOWER) -> Column:
    """Harmonised band code of a fine age label, by its upper bound."""
    return band_code(band_bounds(label, open_at)[1], breaks)
