"""Normalised keys for matching devices and contracts across spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing space, tab, other ASCII white space or no-break space.
_EDGE_SPACE = "^[\\s\\u00A0]+|[\\s\\u00A0]+$"


def contract_present(contract: Column) -> Column:
    """A contract counts when it has content after removing plain spaces.

    Only U+0020 is removed for this test: a tab or a no-break space is content.
    NULL gives NULL, which a filter treats as false.
    """
    return F.length(F.trim(contract)) > 0


def canonical_contract(contract: Column) -> Column:
    """Contract with edge white space removed and upper-cased."""
    return F.upper(F.regexp_replace(contract, _EDGE_SPACE, ""))


def device_key(mac: Column) -> Column:
    """Device id upper-cased with colons removed; NULL when empty."""
    key = F.upper(F.regexp_replace(mac, ":", ""))
    return F.when(key != "", key)


def region_key(region: Column) -> Column:
    """Region without edge spaces, tabs and no-break spaces, upper-cased; NULL when empty or unknown."""
    key = F.upper(F.regexp_replace(region, "^[ \\t\\u00A0]+|[ \\t\\u00A0]+$", ""))
    return F.when(~key.isin("", "UNKNOWN"), key)
