"""Identifier and name expressions for vendor exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder an ad server leaves in place of an affiliate id when its macro
# was not expanded.
UNEXPANDED_AFFILIATE_MACRO = "{affiliate_id}"

END_OF_JSON = "end of the platform field"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_name_id(name) -> Column:
    """Remove every parenthesised run of digits and the whitespace before it.

    ``'Alpha (12) Beta (34)'`` gives ``'Alpha Beta'``; NULL stays NULL.
    """
    return F.regexp_replace(_col(name), r"\s*\(\d+\)", "")


def tier_affiliate_id(tier3) -> Column:
    """Affiliate id inside a Rockerbox Tier 3 value.

    Cut at the first non-digit character when at least one more character
    follows it: ``'123_x'`` gives ``'123'``, ``'123x'`` stays, and
    ``'{affiliate_id}'`` gives an empty string.
    """
    return F.regexp_replace(_col(tier3), r"(?s)\D.+", "")


def json_medium(platform) -> Column:
    """Top-level JSON field ``medium`` as text (a number gives its digits); NULL if absent or not JSON."""
    # The JSON parser stops after the first value, so text may follow that is not JSON.  Put into a list in front of a
    # mark, the whole text is a single value exactly if the mark is the second and last item.
    marked = F.concat(F.lit("["), _col(platform), F.lit(f',"{END_OF_JSON}"]'))
    items = F.try_variant_get(F.try_parse_json(marked), "$", "array<variant>")
    # As the item of an array, the parsed value is used several times but parsed once.
    whole = F.filter(F.array(items), lambda found: (F.size(found) == 2) & (F.try_variant_get(found[1], "$", "string") == END_OF_JSON))
    return F.get(F.transform(whole, lambda found: F.try_variant_get(found[0], "$.medium", "string")), 0)


def resolve_affiliate_id(campaign_id, medium, numbers) -> Column:
    """The campaign id when it is one of the campaign's own numbers, else ``medium``."""
    cid = _col(campaign_id)
    return F.when(F.array_contains(_col(numbers), cid), cid).otherwise(_col(medium))


def not_equal_null_safe(c, value) -> Column:
    """True unless ``c`` equals ``value``; NULL rows are kept, as pandas ``!=`` keeps NaN."""
    return ~_col(c).eqNullSafe(F.lit(value) if not isinstance(value, Column) else value)
