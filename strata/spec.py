"""Dataset configuration.

A dataset (one table name, one schema, one source prefix) is described by a
:class:`DatasetSpec`. Specs come from a YAML document with a ``global`` section
and a list of ``pipelines``; :func:`load_config` turns such a document into specs.
Names are upper-cased on the way in, so every later comparison is
case-insensitive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Type names used in configs, mapped to Spark types.
CONFIG_TYPES = {
    "NUMBER": T.DecimalType(38, 0),
    "FLOAT": T.DoubleType(),
    "STRING": T.StringType(),
    "VARIANT": T.VariantType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "TIMESTAMP_LTZ": T.TimestampType(),
}


# File formats of landed objects, and the names that such files have unless configured otherwise.
FILE_FORMATS = {"CSV": "*.csv", "PARQUET": "*.parquet"}


def config_type(name: str) -> T.DataType:
    """Spark type for a config type name (case-insensitive)."""
    key = name.strip().upper()
    if key in CONFIG_TYPES:
        return CONFIG_TYPES[key]
    return T._parse_datatype_string(name.strip().lower())


_FIELD_RE = re.compile(
    r"^\s*(?P<column>[A-Za-z_][A-Za-z0-9_$]*)\s*:\s*(?P<path>[^:]+?)\s*::\s*(?P<type>[A-Za-z_][A-Za-z0-9_(), ]*?)"
    r"\s+(?i:AS)\s+(?P<alias>[A-Za-z_][A-Za-z0-9_$]*)\s*$"
)


@dataclass(frozen=True)
class FlattenField:
    """One typed field read from a JSON column: ``COL:path::TYPE AS ALIAS``."""

    column: str
    path: str
    type_name: str
    alias: str

    @classmethod
    def parse(cls, text: str) -> "FlattenField":
        m = _FIELD_RE.match(text)
        if not m:
            raise ValueError(f"flatten field must look like COL:path::TYPE AS ALIAS, got {text!r}")
        return cls(m["column"].upper(), m["path"], m["type"].strip().upper(), m["alias"].upper())

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def data_type(self) -> T.DataType:
        return config_type(self.type_name)

    @property
    def json_path(self) -> str:
        return "$." + self.path


_JSON_VALUE_RE = re.compile(
    r"'(?:[^']|'')*'|(?P<column>[A-Za-z_][\w$]*):(?P<path>[A-Za-z_][\w$]*(?:\.[\w$]+|\[\d+\])*)"
    r"::(?P<type>[A-Za-z_]\w*(?:\(\s*\d+\s*(?:,\s*\d+\s*)?\))?)")
_EXPRESSION_RE = re.compile(r"^\s*(?P<expression>\S.*?)\s+(?i:AS)\s+(?P<alias>[A-Za-z_][A-Za-z0-9_$]*)\s*$", re.DOTALL)


@dataclass(frozen=True)
class ExpressionField:
    """A field computed by an SQL expression: ``EXPRESSION AS ALIAS``.

    ``COL:path::TYPE`` inside the expression, but not inside a string literal, reads a typed value from a JSON column.
    """

    expression: str
    alias: str

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(m["column"].upper() for m in _JSON_VALUE_RE.finditer(self.expression) if m["column"])

    def sql(self, getter: str = "variant_get") -> str:
        """The expression in Spark SQL, with JSON values read by ``getter``."""
        def value(m: re.Match) -> str:
            if not m["column"]:
                return m[0]
            kind = config_type(m["type"]).simpleString()
            return f"{getter}(try_parse_json(CAST({m['column']} AS STRING)), '$.{m['path']}', '{kind}')"

        return _JSON_VALUE_RE.sub(value, self.expression)


def parse_field(text: str, column: str | None = None) -> FlattenField | ExpressionField:
    """A configured field: a typed JSON value (of ``column`` if it names none), or an SQL expression."""
    for candidate in (text, f"{column}:{text}"):
        if _FIELD_RE.match(candidate):
            return FlattenField.parse(candidate)
    m = _EXPRESSION_RE.match(text)
    if not m:
        raise ValueError(f"a field must look like COL:path::TYPE AS ALIAS or EXPRESSION AS ALIAS, got {text!r}")
    return ExpressionField(m["expression"], m["alias"].upper())


@dataclass(frozen=True)
class Subset:
    """A curated output: rows of STAGING meeting every filter.

    ``secure`` subsets are published as views that follow STAGING; the others are
    snapshot tables replaced on every rebuild.
    """

    name: str
    filters: tuple[str, ...] = ()
    secure: bool = False


# Facts about a loaded record that the expressions of lineage columns may use.
LOAD_TIME = "METADATA$START_SCAN_TIME"
FILE_NAME = "METADATA$FILENAME"
FILE_ROW_NUMBER = "METADATA$FILE_ROW_NUMBER"
FILE_CHECKSUM = "METADATA$FILE_CONTENT_KEY"
FILE_LAST_MODIFIED = "METADATA$FILE_LAST_MODIFIED"
FILE_SIZE = "METADATA$FILE_SIZE"


@dataclass(frozen=True)
class SystemColumn:
    """A lineage column: its name, stored type and SQL expression over the facts above."""

    name: str
    type_name: str
    expression: str

    @property
    def sql(self) -> str:
        return re.sub(r"METADATA\$\w+", lambda m: f"`{m[0].upper()}`", self.expression, flags=re.IGNORECASE)


# Lineage columns of RAW rows where the configuration names none.
SYSTEM_COLUMNS = (
    SystemColumn("__INGESTED_TIMESTAMP", "TIMESTAMP_LTZ", LOAD_TIME),
    SystemColumn("__FILE_NAME", "STRING", FILE_NAME),
    SystemColumn("__FILE_ROW_NUMBER", "NUMBER", FILE_ROW_NUMBER),
    SystemColumn("__FILE_CHECKSUM", "STRING", FILE_CHECKSUM),
    SystemColumn("__FILE_LAST_MODIFIED", "TIMESTAMP_NTZ", FILE_LAST_MODIFIED),
)


@dataclass(frozen=True)
class Entries:
    """A JSON column that gives one row per top-level entry, and the columns that hold an entry's parts.

    A part without a column is left out. ``text`` gives values as text: strings without quotes, JSON null as NULL, others as JSON.
    With ``keep``, a row without entries stays, and its parts are NULL. Several columns give a row per combination.
    """

    column: str
    key: str | None = None
    index: str | None = None
    value: str | None = None
    text: bool = True
    keep: bool = False

    @classmethod
    def parse(cls, config: str | dict, keep: bool) -> "Entries":
        if isinstance(config, str):
            return cls(config.upper(), "ENTRY_KEY", "ENTRY_INDEX", "ENTRY_VALUE", False, keep)
        names = {part: config[part].upper() for part in ("key", "index", "value") if config.get(part)}
        return cls(config["column"].upper(), **names, keep=bool(config.get("keep_without_content", keep)))


@dataclass(frozen=True)
class DatasetSpec:
    """Everything needed to run one dataset through RAW, STAGING and CURATED."""

    schema: str
    namespace: str
    bucket: str
    bucket_path: str
    file_format: str = "CSV"
    file_pattern: str = "*.csv"
    max_file_count: int = 5
    column_overrides: dict = field(default_factory=dict)
    primary_keys: tuple[str, ...] = ()
    sort_key: tuple[str, ...] = ("__INGESTED_TIMESTAMP",)
    exclude_columns: tuple[str, ...] = ()
    flatten: tuple[FlattenField | ExpressionField, ...] = ()
    entries: tuple[Entries, ...] = ()
    keep_without_content: bool = False
    subsets: tuple[Subset, ...] = ()
    raw_database: str = "RAW"
    staging_database: str = "STAGING"
    curated_database: str = "CURATED"
    system_columns: tuple[SystemColumn, ...] = SYSTEM_COLUMNS

    @property
    def dataset(self) -> str:
        return f"{self.schema}.{self.namespace}"

    @property
    def directory(self) -> str:
        """Source prefix as a directory, always ending with a slash."""
        return self.bucket_path.strip("/") + "/"

    @property
    def overrides(self) -> dict[str, T.DataType]:
        return {k.upper(): config_type(v) for k, v in self.column_overrides.items()}

    @property
    def json_columns(self) -> tuple[str, ...]:
        """Columns the flatten fields read, in first-use order."""
        seen: list[str] = []
        for f in self.flatten:
            seen += [c for c in f.columns if c not in seen]
        return tuple(seen)

    def lineage_column(self, fact: str) -> str | None:
        """The lineage column that holds ``fact`` as it is, if one does."""
        return next((c.name for c in self.system_columns if c.expression.strip().upper() == fact), None)

    @property
    def tiebreak(self) -> tuple[str, ...]:
        """Columns that order rows which the sort key leaves tied: file, then record."""
        return tuple(c for c in map(self.lineage_column, (FILE_NAME, FILE_ROW_NUMBER)) if c)

    def with_sort_key(self, *keys: str) -> "DatasetSpec":
        return replace(self, sort_key=tuple(keys))

    def with_flatten(self, *fields: FlattenField | ExpressionField | str) -> "DatasetSpec":
        parsed = tuple(parse_field(f) if isinstance(f, str) else f for f in fields)
        return replace(self, flatten=self.flatten + parsed)


def _spec_from(glob: dict, p: dict) -> DatasetSpec:
    staging = p.get("staging") or {}
    flatten: list[FlattenField | ExpressionField] = []
    for group in staging.get("flatten_columns") or []:
        column = group["column"]
        flatten += [parse_field(f, column) for f in group.get("fields") or []]
    subsets = tuple(
        Subset(s["name"].upper(), tuple(s.get("filters") or ()), bool(s.get("secure", False)))
        for s in p.get("subsets") or []
    )
    dbs = glob.get("databases") or {}
    file_format = p.get("file_format", "CSV").upper()
    if file_format not in FILE_FORMATS:
        raise ValueError(f"file_format of {p['namespace']} must be one of {', '.join(FILE_FORMATS)}, got {file_format}")
    system = tuple(SystemColumn(c["name"].upper(), c["type"], c["expression"]) for c in glob.get("system_columns") or ())
    entries, keep = staging.get("flatten_entries") or [], bool(staging.get("keep_without_content", False))
    return DatasetSpec(
        schema=p["schema"].upper(),
        namespace=p["namespace"].upper(),
        bucket=glob.get("bucket_name", "landing").lower(),
        bucket_path=p["bucket_path"],
        file_format=file_format,
        file_pattern=p.get("file_pattern", FILE_FORMATS[file_format]),
        max_file_count=int(p.get("max_file_count", 5)),
        column_overrides={k.upper(): v for k, v in (p.get("column_overrides") or {}).items()},
        primary_keys=tuple(k.upper() for k in staging.get("primary_keys") or ()),
        sort_key=tuple(staging.get("sort_key") or ("__INGESTED_TIMESTAMP",)),
        exclude_columns=tuple(c.upper() for c in staging.get("exclude_columns") or ()),
        flatten=tuple(flatten),
        entries=tuple(Entries.parse(e, keep) for e in ([entries] if isinstance(entries, str) else entries)),
        keep_without_content=keep,
        subsets=subsets,
        raw_database=dbs.get("raw", "RAW").upper(),
        staging_database=dbs.get("staging", "STAGING").upper(),
        curated_database=dbs.get("curated", "CURATED").upper(),
        system_columns=system or SYSTEM_COLUMNS,
    )


def load_config(text_or_path: str) -> list[DatasetSpec]:
    """Parse a YAML config (text or a path) into one spec per pipeline."""
    import yaml

    if "\n" not in text_or_path and text_or_path.endswith((".yaml", ".yml")):
        with open(text_or_path, encoding="utf-8") as fh:
            doc = yaml.safe_load(fh)
    else:
        doc = yaml.safe_load(text_or_path)
    glob = doc.get("global") or {}
    return [_spec_from(glob, p) for p in doc.get("pipelines") or []]
