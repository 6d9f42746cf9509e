"""Reading feed documents by a schema that is discovered from the data.

Bodies are parsed into Spark's variant type, whose merged schema shows which fields
there are and how they are written. Fields are matched to the transaction layout
ignoring case, so a misspelt ``trPayLines`` still arrives as ``trPaylines``. All of it
runs in the JVM. Only the merged schema, one value, goes to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.schema import TXN_DOCS
from forecourt.session import setting


def parsed(body: Column) -> Column:
    """A JSON object as a variant; NULL for other text, such as a body that was cut off or has text behind it."""
    whole = F.rtrim(body).endswith("}") & F.ltrim(body).startswith("{")
    return F.when(whole, F.try_parse_json(body))


def merged_schema(values: DataFrame) -> T.DataType:
    """The schema of all variants in the column ``v``. Where they disagree it has a variant."""
    # Else the merged schema keeps only the first of two names that differ in case.
    with setting(values.sparkSession, "spark.sql.caseSensitive", "true"):
        text = values.agg(F.schema_of_variant_agg("v")).first()[0]
    return T.DataType.fromDDL(text.replace("OBJECT<", "STRUCT<")) if text else T.NullType()


def _elements(values: DataFrame) -> DataFrame:
    return values.select(F.explode(F.try_variant_get("v", "$", "array<variant>")).alias("v"))


def _member(values: DataFrame, name: str) -> DataFrame:
    return values.select(F.try_variant_get("v", f"$['{name}']", "variant").alias("v"))


def matched_schema(values: DataFrame, layout: T.DataType, found: T.DataType | None = None) -> T.DataType:
    """The discovered schema, as far as ``layout`` has a place for it, with variants for single values.

    Where some documents hold another kind of value than the layout has, say an
    object for an array, those of the right kind are looked at once more by themselves.
    """
    found = merged_schema(values) if found is None else found
    if isinstance(layout, T.StructType):
        if isinstance(found, T.VariantType):
            found = merged_schema(values.where(F.try_variant_get("v", "$", "map<string,variant>").isNotNull()))
        if isinstance(found, T.StructType):
            wanted = {f.name.lower(): f.dataType for f in layout}
            own = [f for f in found if f.name.lower() in wanted]
            return T.StructType([T.StructField(f.name, matched_schema(_member(values, f.name), wanted[f.name.lower()], f.dataType)) for f in own])
    if isinstance(layout, T.ArrayType):
        if isinstance(found, T.ArrayType):
            return T.ArrayType(matched_schema(_elements(values), layout.elementType, found.elementType))
        if isinstance(found, T.VariantType):
            return T.ArrayType(matched_schema(_elements(values), layout.elementType))
    return T.VariantType()


def _single(value: Column, layout: T.DataType) -> Column:
    """A string, or a number that may be written as text; NULL for any other kind of value."""
    kind = F.schema_of_variant(value)
    if isinstance(layout, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    number = F.when(kind != "BOOLEAN", F.try_variant_get(value, "$", "decimal(38,10)"))
    if isinstance(layout, T.DecimalType):
        return number.try_cast(layout)
    return F.when(number == F.floor(number), number.try_cast(layout))


def _one_spelling(found: T.StructType) -> bool:
    return len({f.name.lower() for f in found}) == len(found)


def _type_to_read(found: T.DataType) -> T.DataType:
    """``found`` with a variant for each object that spells a field in several ways, as columns can't tell these apart."""
    if isinstance(found, T.ArrayType):
        return T.ArrayType(_type_to_read(found.elementType))
    if isinstance(found, T.StructType) and len(found) and _one_spelling(found):
        return T.StructType([T.StructField(f.name, _type_to_read(f.dataType)) for f in found])
    return T.VariantType()


def aligned(value: Column, found: T.DataType, layout: T.DataType) -> Column:
    """``value``, which was read as ``_type_to_read(found)``, in the form of ``layout``.

    Of several spellings of a field the layout's own comes first.
    """
    if isinstance(layout, T.StructType) and isinstance(found, T.StructType):
        as_read = isinstance(_type_to_read(found), T.StructType)

        def part(f: T.StructField, to: T.DataType) -> Column:
            own = value[f.name] if as_read else F.try_variant_get(value, f"$['{f.name}']", _type_to_read(f.dataType).simpleString())
            return aligned(own, f.dataType, to)

        def member(field: T.StructField) -> Column:
            own = sorted((f for f in found if f.name.lower() == field.name.lower()), key=lambda f: (f.name != field.name, f.name))
            return F.coalesce(*[part(f, field.dataType) for f in own], F.lit(None).cast(field.dataType)).alias(field.name)

        there = value if as_read else F.try_variant_get(value, "$", "map<string,variant>")
        return F.when(there.isNotNull(), F.struct(*map(member, layout)))
    if isinstance(layout, T.ArrayType) and isinstance(found, T.ArrayType):
        return F.transform(value, lambda v: aligned(v, found.elementType, layout.elementType))
    if isinstance(layout, (T.StructType, T.ArrayType)):
        return F.lit(None).cast(layout)
    return _single(value, layout)


def infer_documents(feed: DataFrame) -> DataFrame:
    """Every feed row's body in the form of the transaction layout: ``feed_key, _id, site_id, trans``.

    Numbers written as text are converted. A value that doesn't fit the layout is NULL,
    and all are if the body isn't a JSON object. Redelivered copies stay.
    """
    values = feed.select("feed_key", parsed(F.col("body")).alias("v"))
    found = matched_schema(values.select("v").where("v is not null"), TXN_DOCS)
    docs = values.select("feed_key", F.try_variant_get("v", "$", _type_to_read(found).simpleString()).alias("doc"))
    return docs.select("feed_key", aligned(F.col("doc"), found, TXN_DOCS).alias("doc")).select("feed_key", "doc.*")
