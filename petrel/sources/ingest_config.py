"""Ingest job configs: parsing and up-front checks.

A config is a JSON object with ``source``, ``target``, ``metadata``
(``extension``, ``sep``, ``header``, ``inferSchema``, ``encoding``,
``columns``), ``parquet`` (``partition_by``, ``number_of_files``,
``compression``, ``savemode``) and optional ``add_columns`` (name to
constant).  Columns are ``name`` plus ``type`` (or ``Datatype``); fixed-width
columns also need a width under ``length`` (or the older spelling ``lenght``).
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

# Type names a fixed-width column may declare.
FIXED_WIDTH_TYPES = ("string", "binary", "boolean", "byte", "short", "integer", "long",
                     "float", "double", "decimal", "date", "timestamp")
DECIMAL_TYPE = re.compile(r"^decimal\(\s*[0-9]+\s*,\s*[0-9]+\s*\)$")

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

REQUIRED_KEYS = ("source", "target", "metadata", "parquet")

# Common spellings of character sets and the names Spark's readers accept.
ENCODING_ALIASES = {
    "latin1": "iso-8859-1",
    "latin-1": "iso-8859-1",
    "iso8859-1": "iso-8859-1",
    "iso_8859_1": "iso-8859-1",
    "utf8": "utf-8",
    "ascii": "us-ascii",
    "utf16": "utf-16",
    "utf32": "utf-32",
}


def canonical_encoding(name: str | None) -> str:
    """The charset name Spark accepts for a configured encoding (utf-8 when unset)."""
    key = (name or "utf-8").strip().lower()
    return ENCODING_ALIASES.get(key, key)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    width: int | None = None
    date_format: str | None = None
    nullable: bool = True


@dataclass(frozen=True)
class IngestConfig:
    source: str
    target: str
    extension: str
    columns: tuple[ColumnSpec, ...]
    sep: str = ","
    header: bool = False
    infer_schema: bool = False
    encoding: str = "utf-8"
    partition_by: tuple[str, ...] = ()
    number_of_files: int | None = None
    compression: str | None = None
    savemode: str = "errorifexists"
    add_columns: tuple[tuple[str, object], ...] = ()

    @property
    def fixed_width(self) -> bool:
        return self.extension == "text"


def _column_type(col: dict) -> object:
    return col.get("type", col.get("Datatype"))


def _column_width(col: dict) -> object:
    return col.get("length", col.get("lenght"))


def config_problem(text: str | None) -> str | None:
    """The first problem that makes a config unrunnable, or None if it is runnable."""
    if text is None or not text.strip():
        return "config is empty"
    try:
        cfg = json.loads(text)
    except json.JSONDecodeError as err:
        return f"config is not valid JSON: {err.msg} at line {err.lineno} column {err.colno}"
    if not isinstance(cfg, dict):
        return "config is not a JSON object"
    for key in REQUIRED_KEYS:
        if key not in cfg:
            return f"missing required key '{key}'"
    meta = cfg["metadata"]
    if not isinstance(meta, dict):
        return "'metadata' is not an object"
    if "extension" not in meta:
        return "missing required key 'metadata.extension'"
    columns = meta.get("columns")
    if not isinstance(columns, list) or not columns:
        return "'metadata.columns' must be a non-empty list"
    fixed = meta["extension"] == "text"
    for i, col in enumerate(columns):
        if not isinstance(col, dict) or not col.get("name"):
            return f"column {i} has no name"
        ctype = _column_type(col)
        if not isinstance(ctype, str) or not ctype:
            return f"column '{col['name']}' has no type (type or Datatype)"
        if fixed:
            width = _column_width(col)
            if type(width) is not int or width <= 0:
                return f"column '{col['name']}' needs a positive integer width (length or lenght)"
            if ctype not in FIXED_WIDTH_TYPES and not DECIMAL_TYPE.match(ctype):
                return f"column '{col['name']}' has unknown type '{ctype}'"
    parquet = cfg["parquet"]
    if not isinstance(parquet, dict):
        return "'parquet' is not an object"
    mode = parquet.get("savemode")
    if mode is not None and mode not in SAVE_MODES:
        return f"unknown save mode '{mode}'"
    extra = cfg.get("add_columns", {})
    if extra is None:
        extra = {}
    if not isinstance(extra, dict):
        return "'add_columns' is not an object"
    for name, value in extra.items():
        if value is None:
            return f"constant '{name}' is null"
        if isinstance(value, dict):
            return f"constant '{name}' is an object"
    return None


def parse_config(text: str) -> IngestConfig:
    """Parse and check a config; raise ValueError naming the first problem."""
    problem = config_problem(text)
    if problem:
        raise ValueError(problem)
    cfg = json.loads(text)
    meta, parquet = cfg["metadata"], cfg["parquet"]
    columns = tuple(
        ColumnSpec(name=c["name"], type=_column_type(c), width=_column_width(c),
                   date_format=c.get("dateFormat"), nullable=c.get("null", True) is not False)
        for c in meta["columns"])
    partition = parquet.get("partition_by") or ()
    if isinstance(partition, str):
        partition = (partition,)
    return IngestConfig(
        source=cfg["source"], target=cfg["target"], extension=meta["extension"], columns=columns,
        sep=meta.get("sep", ","), header=bool(meta.get("header", False)),
        infer_schema=bool(meta.get("inferSchema", False)),
        encoding=canonical_encoding(meta.get("encoding")),
        partition_by=tuple(partition), number_of_files=parquet.get("number_of_files"),
        compression=parquet.get("compression"), savemode=parquet.get("savemode", "errorifexists"),
        add_columns=tuple((cfg.get("add_columns") or {}).items()))
