"""Value tables and tag rules shared by the cleaning and OSM operators."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sidewalk inventory surface codes and the shared surface vocabulary they map to.
INVENTORY_SURFACES = {
    "AC": "asphalt", "AC/AC": "asphalt", "AC/PCC": "asphalt", "PVAS": "asphalt", "ST": "asphalt",
    "PCC": "concrete", "PCC-PAD": "concrete", "PVCC": "concrete",
    "BR": "paving_stones", "GR": "gravel", "UIMPRV": "unimproved",
}

# Surveyed sidewalk surface codes.
SURVEY_SURFACES = {"ACP": "asphalt", "ACP/PCC": "asphalt", "PC": "concrete", "PCC": "concrete", "Wood": "wood"}

# Street segment types that carry no sidewalks: highway, alley, stairs, walkway, trail.
EXCLUDED_SEGMENT_TYPES = [3, 5, 6, 7, 8]

# OSM highway values of pedestrian paths and of streets.
PATH_HIGHWAYS = ["footway", "cycleway", "path", "pedestrian", "service", "steps"]
STREET_HIGHWAYS = ["primary", "secondary", "tertiary", "residential", "service"]

# Tag keys the OSM path layer keeps.
PATH_TAG_KEYS = [
    "bridge", "crossing", "foot", "footway", "ford", "highway", "indoor", "layer", "service",
    "subclass", "surface", "tunnel",
]

# Whitelists of the normalized path tags.
SUBCLASS_VALUES = ["cycleway", "footway", "path", "pedestrian", "service", "steps"]
MARKED_CROSSINGS = ["uncontrolled", "zebra", "marked"]
FOOTWAY_VALUES = ["sidewalk", "crossing"]
SURFACE_VALUES = ["asphalt", "concrete", "gravel", "grass", "paved", "paving_stones", "unpaved"]
SERVICE_VALUES = ["alley", "crossover", "driveway", "parking_aisle", "siding", "spur", "yard"]
BRUNNEL_KEYS = ["bridge", "tunnel", "ford"]
KERB_VALUES = ["flush", "lowered", "raised", "rolled"]


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Exact lookup; unknown codes and null give null."""
    table = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, c)


def tag(tags: Column, key: str) -> Column:
    """Value of ``key`` or null when the key or the map is absent."""
    return F.try_element_at(tags, F.lit(key))


def keep_if(c: Column, allowed: list[str]) -> Column:
    return F.when(c.isin(allowed), c)
