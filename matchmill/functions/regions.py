"""Region lookup based on the platform prefix of a match id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps platform codes to regions, in report display order.
REGION_BY_PLATFORM = {"EUW1": "Europe", "NA1": "North America", "JP1": "Japan"}
OTHER_REGION = "Other"
REGIONS = (*REGION_BY_PLATFORM.values(), OTHER_REGION)


def region_of(match_id: Column | str = "match_id") -> Column:
    """Map an id such as ``EUW1_123`` to its region, ignoring case. Unknown platforms and null ids map to 'Other'."""
    platform = F.upper(F.substring_index(match_id, "_", 1))
    region_map = F.create_map(
        *[F.lit(name) for pair in REGION_BY_PLATFORM.items() for name in pair]
    )
    return F.coalesce(F.try_element_at(region_map, platform), F.lit(OTHER_REGION))


def is_in_region(region: str | None) -> Column:
    """Return a predicate that selects matches in one of the `REGIONS`, or all matches if ``region`` is None."""
    if region is not None and region not in REGIONS:
        raise ValueError(f"region must be one of {', '.join(REGIONS)}, not {region!r}")
    return F.lit(True) if region is None else region_of() == region


def region_sort_key(region: Column) -> Column:
    """Return a sort key that follows the order of `REGIONS`."""
    return F.array_position(F.lit(list(REGIONS)), region)
