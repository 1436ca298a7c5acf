"""The municipality feed: a JSON array of nested municipality objects."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemart import presets
from telemart.functions.text import membership_flag

# State abbreviation paths, in fallback order.
FIRST_PATH = ("microrregiao", "mesorregiao", "uf", "sigla")
SECOND_PATH = ("regiao_imediata", "regiao_intermediaria", "uf", "sigla")

_UF = "struct<id:bigint,sigla:string,nome:string>"
FEED_SCHEMA = (
    "id bigint, nome string, "
    f"microrregiao struct<id:bigint,nome:string,mesorregiao:struct<id:bigint,nome:string,uf:{_UF}>>, "
    f"regiao_imediata struct<id:bigint,nome:string,regiao_intermediaria:struct<id:bigint,nome:string,uf:{_UF}>>"
)


# The same with the key names that the service sends.
SENT_SCHEMA = (
    "id bigint, nome string, "
    f"microrregiao struct<id:bigint,nome:string,mesorregiao:struct<id:bigint,nome:string,UF:{_UF}>>, "
    f"`regiao-imediata` struct<id:bigint,nome:string,`regiao-intermediaria`:struct<id:bigint,nome:string,UF:{_UF}>>"
)


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed file holding one JSON array of municipality objects, as the service sends it.

    Keys are renamed to those of ``FEED_SCHEMA``.

    A single array spans the file, so each file is parsed by one task; the feed describes
    each municipality once (thousands of rows) and does not grow with the fact data.
    """
    sent = spark.read.schema(SENT_SCHEMA).option("multiLine", True).json(path)
    return sent.toDF("id", "nome", "microrregiao", "regiao_imediata").select(
        "id", "nome", *(F.col(name).cast(StructType.fromDDL(FEED_SCHEMA)[name].dataType).alias(name) for name in ("microrregiao", "regiao_imediata"))
    )


# The same two paths in a document as the service sends it, from the object of a municipality.
SENT_PATHS = ("$.microrregiao.mesorregiao.UF.sigla", "$['regiao-imediata']['regiao-intermediaria'].UF.sigla")


def read_feeds(files: DataFrame) -> DataFrame:
    """``file, delivered, objects`` of the files ending in '.json', as the service sends them.

    ``objects`` holds the municipalities in the shape of ``FEED_SCHEMA``, as far as the loads use it. It is NULL
    if a file is not UTF-8, no JSON, or no array of objects with an ``id``. What is wrong in one object
    makes only its own values NULL; objects without a numeric ``id`` are left out.
    """
    text = F.col("content").cast("string")
    sent = F.try_parse_json(F.regexp_replace(F.when(F.is_valid_utf8(text), text), "^\ufeff", ""))
    first, second = (lambda o, path=path: F.try_variant_get(o, path, "string") for path in SENT_PATHS)
    objects = F.transform(F.col("sent"), lambda o: F.struct(
        F.try_variant_get(o, "$.id", "bigint").alias("id"), F.try_variant_get(o, "$.nome", "string").alias("nome"),
        F.struct(F.struct(F.struct(first(o).alias("sigla")).alias("uf")).alias("mesorregiao")).alias("microrregiao"),
        F.struct(F.struct(F.struct(second(o).alias("sigla")).alias("uf")).alias("regiao_intermediaria")).alias("regiao_imediata"),
    ))
    found = F.filter(objects, lambda o: o["id"].isNotNull())
    read = files.where(F.col("file").endswith(".json")).select(
        "file", "delivered", F.try_variant_get(sent, "$", "array<variant>").alias("sent")
    )
    return read.withColumn("found", found).select(
        "file", "delivered", F.when((F.size("found") > 0) | (F.size("sent") == 0), F.col("found")).alias("objects")
    )


def struct_path(path: Sequence[str]) -> Column:
    """A nested field; NULL when any struct on the way is NULL."""
    col = F.col(path[0])
    for name in path[1:]:
        col = col.getField(name)
    return col


def nested_fallback(*paths: Sequence[str]) -> Column:
    """The first non-NULL value among several nested paths."""
    return F.coalesce(*[struct_path(p) for p in paths])


def flatten_feed(
    feed: DataFrame,
    capitals: Iterable[int] = presets.CAPITAL_CODES,
    paths: Sequence[Sequence[str]] = (FIRST_PATH, SECOND_PATH),
    keep_unresolved: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten feed objects to ``cod_ibge, nome_municipio, sigla_uf, capital``.

    The state comes from the first path with a non-NULL value (kept verbatim). Entries
    with no state are dropped unless ``keep_unresolved``. Repeated objects stay repeated;
    also adds ``path`` ('first', 'second', ..., 'none') and ``conflict`` (two paths give
    different non-NULL states). Columns named in ``keep`` are kept.
    """
    names = ["first", "second", "third", "fourth"]
    values = [struct_path(p) for p in paths]
    which = None
    for name, v in zip(names, values):
        which = F.when(v.isNotNull(), F.lit(name)) if which is None else which.when(v.isNotNull(), F.lit(name))
    conflict = F.lit(False)
    for i in range(len(values)):
        for j in range(i + 1, len(values)):
            conflict = conflict | F.coalesce(values[i] != values[j], F.lit(False))
    out = feed.select(
        F.col("id").alias("cod_ibge"),
        F.col("nome").alias("nome_municipio"),
        F.coalesce(*values).alias("sigla_uf"),
        membership_flag(F.col("id"), capitals).alias("capital"),
        which.otherwise(F.lit("none")).alias("path"),
        conflict.alias("conflict"),
        *keep,
    )
    return out if keep_unresolved else out.where(F.col("sigla_uf").isNotNull())
