"""Text expressions: HTML escaping, placeholder templates and number formatting.

All are built-in column expressions, so they run inside whole-stage code
generation (the higher-order ones are interpreted, which is why callers apply
them on the small side: per product, per template, or last, per message).
"""

from __future__ import annotations

import html.entities
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A placeholder is a lower-case name in braces, such as {firstname}.
PLACEHOLDER = r"\{[a-z_]+\}"
# Tokens of a template: placeholders, runs of text without a brace, or a lone
# brace.  CSS such as td{padding:4px} never forms a placeholder.
TEMPLATE_TOKEN = PLACEHOLDER + r"|[^{]+|\{"

# The five characters escaped in HTML attributes, ampersand first, with their
# replacements (single quote as a numeric reference).
ATTRIBUTE_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_attr(text: Column | str) -> Column:
    """Escape & < > " ' for an HTML attribute or body."""
    out = _col(text)
    for char, entity in ATTRIBUTE_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def _named_entity_map() -> Column:
    """Character -> entity for every named HTML 4 entity, plus the single quote.

    Built from the standard library's HTML 4 table rather than spelled out.
    """
    pairs = {chr(cp): f"&{name};" for cp, name in html.entities.codepoint2name.items()}
    pairs["'"] = "&#039;"
    args = []
    for char in sorted(pairs):
        args += [F.lit(char), F.lit(pairs[char])]
    return F.create_map(*args)


def escape_text(text: Column | str) -> Column:
    """Write every character that has a named HTML 4 entity as that entity.

    Works character by character (code points, so CJK and emoji stay whole),
    which makes double escaping impossible.  Characters without a named entity
    are kept as they are.
    """
    entities = _named_entity_map()
    chars = F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)
    return F.array_join(
        F.transform(chars, lambda c: F.coalesce(F.try_element_at(entities, c), c)), "")


def template_tokens(body: Column | str) -> Column:
    """Split a template body into placeholder and literal tokens."""
    return F.regexp_extract_all(_col(body), F.lit(TEMPLATE_TOKEN), 0)


def _is_placeholder(token: Column) -> Column:
    return token.rlike("^" + PLACEHOLDER + "$")


def _placeholder_name(token: Column) -> Column:
    return token.substr(F.lit(2), F.length(token) - 2)


def fill_tokens(tokens: Column, values: Column,
                written: Callable[[Column, Column], Column] = lambda name, value: value) -> Column:
    """Replace placeholder tokens by their value in one pass.

    Values are never re-expanded; placeholders without a value stay literal.
    ``written`` gives the form of a named value in the text, such as its
    escaped form; it is applied only to the values that the text uses.
    """
    def filled(token: Column) -> Column:
        name = _placeholder_name(token)
        value = written(name, F.try_element_at(values, name))
        return F.when(_is_placeholder(token), F.coalesce(value, token)).otherwise(token)

    return F.array_join(F.transform(tokens, filled), "")


def unresolved_placeholders(tokens: Column, values: Column) -> Column:
    """Placeholders in ``tokens`` that ``values`` does not bind, as written."""
    return F.filter(tokens, lambda t: _is_placeholder(t)
                    & ~F.map_contains_key(values, _placeholder_name(t)))


def plain_number(value: Decimal) -> str:
    """A decimal without trailing zeros: 10 -> '10', 12.50 -> '12.5'."""
    text = format(Decimal(value).normalize(), "f")
    return text


def rate_2dp(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator rounded half up to 2 decimals; 0.00 for 0/0.

    Exact integer arithmetic: hundredths = (20000 * n + d) div (2 * d), so no
    binary floating-point error can move a value across a half.
    """
    num = numerator.cast("long")
    den = denominator.cast("long")
    top = F.lit(20000) * num + den
    bottom = F.lit(2) * den
    hundredths = F.round((top - F.pmod(top, bottom)) / bottom).cast("long")
    rate = (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(12,2)")
    return F.when(den > 0, rate).otherwise(F.lit(0).cast("decimal(12,2)"))


def coerce(value: Column | str, data_type: str = "int") -> Column:
    """Cast a setting or text column to a number; values that do not parse become 0."""
    return F.coalesce(_col(value).try_cast(data_type), F.lit(0).cast(data_type))
