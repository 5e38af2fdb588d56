"""Reading whole-real prices from extracted price text.

Both rules drop cents and read every dot as a thousands mark. Only the ASCII
digits 0-9 count, and an amount beyond 32 bits gives NULL, as does text
without a match or a match without digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewatch.schemas import CLASS_LAYOUT, ID_LAYOUT

# "R$", optional white space (any Unicode space, so (?U)), a run of digits and
# dots, then a decimal comma. The run is the price with its thousands marks.
CURRENCY_PATTERN = r"(?U)R\$\s*([0-9.]+),"

# The first run of digits and dots anywhere in the text.
WHOLE_PATTERN = r"([0-9.]+)"


def _digits_to_int(run: Column) -> Column:
    digits = F.translate(run, ".", "")
    return F.when(digits != "", digits.try_cast("int"))


def parse_currency_price(text: Column | str) -> Column:
    """Price from text such as ``R$ 2.899,99``: needs the R$ sign and the decimal comma."""
    col = F.col(text) if isinstance(text, str) else text
    return _digits_to_int(F.regexp_extract(col, CURRENCY_PATTERN, 1))


def currency_prices(text: Column | str) -> Column:
    """All prices of a text, each read as by ``parse_currency_price``, in order; unreadable ones are NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(col, F.lit(CURRENCY_PATTERN), F.lit(1)), _digits_to_int)


def last_currency_price(text: Column | str) -> Column:
    """The last price of an offer such as ``De R$ 3.000,00 por R$ 2.500,00``; NULL if that one is unreadable."""
    return F.try_element_at(currency_prices(text), F.lit(-1))


def parse_whole_price(text: Column | str) -> Column:
    """Price from the first run of digits and dots anywhere, such as ``1.299,``."""
    col = F.col(text) if isinstance(text, str) else text
    return _digits_to_int(F.regexp_extract(col, WHOLE_PATTERN, 1))


def parse_layout_price(layout: Column | str, text: Column | str) -> Column:
    """The price rule of each layout: currency text for the class layout,
    bare numbers for the id layout, NULL for any other layout."""
    lay = F.col(layout) if isinstance(layout, str) else layout
    return (
        F.when(lay == CLASS_LAYOUT, parse_currency_price(text))
        .when(lay == ID_LAYOUT, parse_whole_price(text))
    )


def parse_offer_price(layout: Column | str, text: Column | str) -> Column:
    """As ``parse_layout_price``, but a currency text with several prices counts with its last one."""
    lay = F.col(layout) if isinstance(layout, str) else layout
    return F.when(lay == CLASS_LAYOUT, last_currency_price(text)).otherwise(parse_layout_price(lay, text))
