"""The packaged user-activity configuration and the table layouts it implies."""

from __future__ import annotations

from dataclasses import replace
from functools import lru_cache
from importlib import resources

from pyspark.sql import types as T

from strata.spec import DatasetSpec, load_config

# Columns of the events dataset that its producers agreed on; files may bring more.
EVENT_COLUMNS = T.StructType([T.StructField(name, kind) for name, kind in {
    "ID": T.LongType(), "NAME": T.StringType(), "COUNTRY": T.StringType(), "EVENT_TYPE": T.StringType(),
    "EVENT_DATE": T.TimestampNTZType(), "EVENT_METADATA": T.StringType(), "SOURCE_PLATFORM": T.StringType(),
}.items()])


@lru_cache
def _packaged(name: str) -> tuple[DatasetSpec, ...]:
    return tuple(load_config(resources.files("strata.config").joinpath(name).read_text(encoding="utf-8")))


def user_activity() -> tuple[DatasetSpec, ...]:
    return _packaged("user_activity.yaml")


def event_attributes() -> DatasetSpec:
    """One row per JSON entry of each event."""
    return _packaged("event_attributes.yaml")[0]


def event_campaign_tags() -> DatasetSpec:
    """Tags of each event, paired with the attributes of its campaign."""
    return _packaged("event_campaign_tags.yaml")[0]


def archive() -> tuple[DatasetSpec, ...]:
    return _packaged("archive.yaml")


def event_channels() -> DatasetSpec:
    """Events by channel, with lineage columns, sort keys and fields of its own."""
    return _packaged("event_channels.yaml")[0]


def user_events() -> DatasetSpec:
    return next(s for s in user_activity() if s.namespace == "USER_EVENTS")


def user_profiles() -> DatasetSpec:
    return next(s for s in user_activity() if s.namespace == "USER_PROFILES")


def user_events_latest_wins() -> DatasetSpec:
    """The events dataset with a latest-wins merge: last record of the last load."""
    return replace(user_events(), sort_key=("__INGESTED_TIMESTAMP DESC", "__FILE_NAME DESC",
                                            "__FILE_ROW_NUMBER DESC"))
