"""Column expressions that format values for the report.

Formatters return null when there is no value to display, so the caller can choose a placeholder.
With ``markup=False`` they return plain text instead of HTML.

Numeric inputs are passed by column name. Typical values are formatted with integer arithmetic, which is three
times as fast as ``format_number``. Very large values and values near a rounding boundary fall back to it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    convert_timezone,
    expr,
    lit,
    regexp_replace,
    reverse,
    substring,
    url_encode,
    when,
)

from quotesieve.functions.entities import escape_html
from quotesieve.functions.numbers import finite_or_null

MISSING = "-"

# Korean markets show gains in red and losses in blue.
UP_COLOUR = "#ff4d4d"
DOWN_COLOUR = "#4da6ff"

DETAIL_URL = "https://quotes.example/item?code="
NAME_WIDTH_PX = 90
# Attributes for name links. The inline style truncates long names with an ellipsis.
_LINK_ATTRIBUTES = (
    'target="_blank" class="text-info text-decoration-none fw-bold" style="display: inline-block; '
    'max-width: {width}px; overflow: hidden; text-overflow: ellipsis; white-space: nowrap; vertical-align: middle;"'
)

MARKET_TIME_ZONE = "+09:00"


def format_abs_integer(column: str) -> Column:
    """Format the truncated absolute value as ``1,234``, or return null if it does not fit in 64 bits."""
    abs_sql = f"bigint(abs({column}))"
    return expr(
        f"""case when {column} between -999 and 999 then string({abs_sql})
                 when abs(double({column})) between 1e3 and 999999
                      then concat({abs_sql} div 1000, ',', lpad({abs_sql} % 1000, 3, '0'))
                 else replace(format_number(try_cast({column} as bigint), 0), '-') end"""
    )


def add_thousands_separators(digits: Column) -> Column:
    """Strip leading zeros from a digit string of any length and insert thousands separators."""
    reversed_digits = reverse(regexp_replace(digits, r"\A0+(?=[0-9])", ""))
    return reverse(regexp_replace(reversed_digits, "[0-9]{3}(?=[0-9])", "$0,"))


def format_amount(column: str) -> Column:
    """Format a truncated amount as ``-1,234``. Zero becomes null because the sources use 0 for unknown values."""
    return concat(
        expr(f"case when {column} >= 1 then '' when {column} <= -1 then '-' end"),
        format_abs_integer(column),
    )


def format_abs_decimal(column: str) -> Column:
    """Format the absolute value as ``1234.50``, rounding its exact binary value half to even (2.675 gives 2.67).

    Spark's ``round``, ``bround`` and ``format_string`` use the shortest decimal representation and give 2.68.
    """
    cents_sql = f"bigint(rint(abs({column}) * 100))"
    fast_path = expr(
        f"concat({cents_sql} div 100, '.', lpad({cents_sql} % 100, 2, '0'))"
    )
    # Java prints only the leading digits of a large double, so format the integer part separately.
    fallback = expr(
        f"""transform(array(abs(double({column}))), size ->
                case when size < pow(2, 46) then format_number(size, '0.00')
                     when size < pow(2, 62) then concat(floor(size), format_number(size % 1, '.00'))
                     when size < double('infinity') then concat({_exact_digits_sql("size")}, '.00') end)[0]"""
    )
    return when(_is_safe_to_round(column), fast_path).otherwise(fallback)


def format_two_decimals(column: str) -> Column:
    """Format like :func:`format_abs_decimal`, with a minus sign for negatives, even those that round to ``-0.00``."""
    sign = expr(
        f"if({column} < 0 or {column} = 0 and string({column}) = '-0.0', '-', '')"
    )
    return concat(sign, format_abs_decimal(column))


def round_as_displayed(column: str) -> Column:
    """Round to the numeric value displayed by :func:`format_two_decimals`."""
    fallback = call_function(
        "format_number", finite_or_null(col(column)), lit("0.00")
    ).cast("double")
    return when(
        _is_safe_to_round(column), expr(f"rint({column} * 100) / 100")
    ).otherwise(fallback)


def rate(column: str, markup: bool = True) -> Column:
    """Format a percentage as ``+1.50%``, ``-1.50%`` or ``0.00%``, using the sign before rounding."""
    return _format_with_direction(
        concat(format_abs_decimal(column), lit("%")), column, "+", "-", markup
    )


def format_net_flow(column: str, markup: bool = True) -> Column:
    """Format a net flow as ``+1,234``, ``-1,234`` or ``0``, using the sign after truncation."""
    return _format_with_direction(
        format_abs_integer(column), f"{column} - {column} % 1", "+", "-", markup
    )


def format_change(magnitude: Column, rate_column: str, markup: bool = True) -> Column:
    """Prefix a formatted magnitude with the rate's direction, if finite: ``▲ 1,200``, ``▼ 1,200`` or ``1,200``."""
    direction = f"if(abs({rate_column}) < double('infinity'), {rate_column}, 0)"
    return when(magnitude == "0", "0").otherwise(
        _format_with_direction(magnitude, direction, "▲ ", "▼ ", markup)
    )


def format_name_link(
    code: Column,
    name: Column,
    detail_url: str = DETAIL_URL,
    width_px: int = NAME_WIDTH_PX,
) -> Column:
    """Render the escaped name as a width-limited link to ``detail_url`` followed by the URL-encoded code."""
    attributes = _LINK_ATTRIBUTES.format(width=width_px)
    href = concat(escape_html(lit(detail_url)), url_encode(code))
    return concat(
        lit('<a href="'), href, lit(f'" {attributes}>'), escape_html(name), lit("</a>")
    )


def format_timestamp(utc_time: Column | str, zone: str = MARKET_TIME_ZONE) -> Column:
    """Format a timezone-naive UTC timestamp as ``yyyy-MM-dd HH:mm`` in ``zone`` (market time by default).

    ``date_format`` would convert through the session time zone and shift times in its daylight-saving gap.
    """
    return substring(
        convert_timezone(lit("UTC"), lit(zone), utc_time).cast("string"), 1, 16
    )


def _exact_digits_sql(value_sql: str) -> str:
    """Build SQL for the exact digits of a double >= 2^62, treating it as a 64-bit integer times a power of two.

    The integer is repeatedly doubled using 18 limbs of 18 digits. A limb receives a carry if the next is >= base / 2.
    """
    base = 10**18
    exponent = f"(int(log2({value_sql})) - 60)"
    mantissa = f"bigint({value_sql} / pow(2, {exponent}))"
    limbs = f"concat(array_repeat(0L, 16), array({mantissa} div {base}, {mantissa} % {base}))"
    doubled = f"transform(limbs, (limb, i) -> 2 * limb % {base} + if(get(limbs, i + 1) >= {base // 2}, 1, 0))"
    product = f"aggregate(sequence(1, {exponent}), {limbs}, (limbs, step) -> {doubled})"
    return f"trim(leading '0' from array_join(transform({product}, limb -> lpad(limb, 18, '0')), ''))"


def _is_safe_to_round(column: str) -> Column:
    """Return true if floating-point error from multiplying by 100 cannot affect rounding to two decimals."""
    return expr(
        f"abs({column}) < 1e9 and abs({column} * 100 - rint({column} * 100)) < 0.499d"
    )


def _format_with_direction(
    magnitude: Column, direction: str, up_sign: str, down_sign: str, markup: bool
) -> Column:
    """Prefix ``magnitude`` with the sign of the SQL expression ``direction``, and colour both if ``markup`` is set."""
    if markup:
        up_sign = f'<span style="color: {UP_COLOUR};">{up_sign}'
        down_sign = f'<span style="color: {DOWN_COLOUR};">{down_sign}'
    prefix = expr(
        f"case when {direction} > 0 then '{up_sign}' when {direction} < 0 then '{down_sign}' else '' end"
    )
    suffix = expr(f"if({markup} and {direction} != 0, '</span>', '')")
    return concat(prefix, magnitude, suffix)
