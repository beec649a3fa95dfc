"""Validate and parse XML documents held one per row.

A document is checked against an XSD and parsed by a single ``from_xml``
call, so each document is read once.  Documents that are missing, not
well formed, or do not fit the XSD come back with a NULL parse and are set
aside whole with a reason; nothing of a rejected document goes further.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.workspace import scratch_path


def xml_options(xsd_path: str | None = None) -> dict[str, str]:
    """Reader options: keep element text untrimmed, validate when an XSD is given."""
    options = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}
    if xsd_path:
        options["rowValidationXSDPath"] = xsd_path
    return options


def stage_xsd(spark: SparkSession, schemas: DataFrame, name: str) -> str:
    """Write the XSD named ``name`` from a (name, xsd) table to a shared file; return its path.

    The file lives under the session's shared folder, so every executor
    opens the same XSD.
    """
    found = schemas.where(F.col("name") == name).select(F.col("xsd").alias("value"))
    if found.isEmpty():
        raise ValueError(f"no XML schema named {name!r}")
    path = scratch_path(spark, f"xsd-{name}")
    found.coalesce(1).write.text(path)
    return spark.read.text(path).inputFiles()[0]


def parse_documents(docs: DataFrame, schema: str, xsd_path: str | None,
                    xml_col: str = "xml", root_field: str = "entry") -> DataFrame:
    """Add ``doc`` (the parsed document) and ``valid`` to a table of documents.

    With an XSD whose root requires at least one ``root_field`` element, a
    valid document always has a non-empty ``root_field`` array, and a
    rejected one has none.
    """
    doc = F.from_xml(F.col(xml_col), schema, xml_options(xsd_path))
    parsed = docs.withColumn("doc", doc)
    entries = F.col(f"doc.{root_field}")
    return parsed.withColumn("valid", F.coalesce(entries.isNotNull() & (F.size(entries) > 0),
                                                 F.lit(False)))


def rejection_reason(xml: Column, schema_name: str) -> Column:
    """Why a rejected document was rejected."""
    shape_only = F.from_xml(xml, "value STRING", xml_options(None))
    return (F.when(xml.isNull(), F.lit("missing document"))
            .when(F.trim(xml) == "", F.lit("empty document"))
            .when(shape_only.isNull(), F.lit("not well-formed XML"))
            .otherwise(F.lit(f"does not conform to XML schema {schema_name}")))


def _local(name: str) -> str:
    return name.rpartition("}")[2]


def _values(record: ElementTree.Element) -> Iterator[tuple[int, int | None, str, str]]:
    """(element_no, parent_no, path, value) of every attribute and text within a record, in document order."""
    number, waiting = 0, [(record, None, "")]
    while waiting:
        element, parent, path = waiting.pop()
        for name, value in element.items():
            yield number, parent, f"{path}/@{_local(name)}".lstrip("/"), value
        if element.text and not len(element):
            yield number, parent, path, element.text
        waiting += [(child, number, f"{path}/{_local(child.tag)}".lstrip("/")) for child in reversed(element)]
        number += 1


_VALUE_FIELDS = pa.schema([("doc_id", pa.int64()), ("entry_pos", pa.int32()), ("element_no", pa.int32()), ("parent_no", pa.int32()),
                           ("path", pa.string()), ("value", pa.string())])


def read_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values of each record in batches of (doc_id, document); one document at a time becomes Python objects."""
    for batch in batches:
        for doc_id, xml in zip(*batch.columns):
            number = doc_id.as_py()
            for at, record in enumerate(ElementTree.fromstring(xml.as_py())):
                rows = [(number, at, *value) for value in _values(record)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _VALUE_FIELDS)],
                                                     schema=_VALUE_FIELDS)


def record_values(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """One row per attribute and per element text of every record in well-formed documents.

    Records are the elements below a document's root, numbered as ``entry_pos``.
    ``element_no`` numbers a record's elements from 0, the record itself, in document
    order, and ``parent_no`` is that of the element around it.  ``path`` joins the
    element names below the record, an attribute's with ``@`` last.  Names have no
    namespace.  Text beside child elements is left out, and an empty element has no row.
    """
    return docs.select(F.col("doc_id").cast("bigint"), xml_col).mapInArrow(
        read_values, "doc_id BIGINT, entry_pos INT, element_no INT, parent_no INT, path STRING, value STRING")
