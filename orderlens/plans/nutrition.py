"""Food nutrition market gap: clean the nutrition dump, bucket products by their
category tags and find the bucket with the fewest high-protein, low-sugar products."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.dedupe import distinct_by_key
from orderlens.operators.topk import top_k
from orderlens.session import new_output_dir
from orderlens.sources.tables import Tables

NUTRIENTS = ["sugars_100g", "proteins_100g", "fat_100g", "carbohydrates_100g"]

# Buckets in priority order, each with the keywords that select it (first match wins).
CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("Snacks", ["snack", "biscuit", "cookie", "bar"]),
    ("Dairy", ["dair", "yogurt", "cheese", "lacteo", "milk"]),
    ("Beverages", ["beverage", "soda", "juice", "drink", "getranke"]),
    ("Cereals", ["cereal"]),
    ("Plant-based", ["plant", "legume", "nut"]),
    ("Meals", ["meal", "frozen", "meat", "sauce"]),
]
OTHER = "Other"

# Protein sources and the ingredient words that name them.
PROTEIN_SOURCES: list[tuple[str, list[str]]] = [
    ("whey", ["whey"]),
    ("soy", ["soy", "soya"]),
    ("pea", ["pea"]),
    ("peanut", ["peanut", "peanuts"]),
    ("egg", ["egg", "eggs"]),
    ("milk", ["milk"]),
    ("almond", ["almond", "almonds"]),
    ("chickpea", ["chickpea", "chickpeas"]),
    ("lentil", ["lentil", "lentils"]),
    ("hazelnut", ["hazelnut", "hazelnuts"]),
]

QUADRANTS = [
    "high protein, low sugar",
    "high protein, high sugar",
    "low protein, low sugar",
    "low protein, high sugar",
]


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_food_products(products: DataFrame) -> DataFrame:
    """Drop rows without a name, sugar or protein, or with impossible nutrient values."""
    df = distinct_by_key(products, ["code"])
    name = _strip(F.col("product_name"))
    in_range = [F.col(c).isNull() | F.col(c).between(0, 100) for c in NUTRIENTS]
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in NUTRIENTS[1:]), F.coalesce(F.col(NUTRIENTS[0]), F.lit(0.0)))
    keep = name.isNotNull() & (name != "") & F.col("sugars_100g").isNotNull() & F.col("proteins_100g").isNotNull()
    for cond in in_range:
        keep = keep & cond
    keep = keep & (total <= 100)
    return df.where(keep).select(
        "code", name.alias("product_name"), "categories_tags", "ingredients_text", *NUTRIENTS
    )


def _tags(col: Column) -> Column:
    parts = F.transform(F.split(col, ","), lambda t: F.regexp_replace(F.lower(F.trim(t)), "^[^:]*:", ""))
    return F.filter(parts, lambda t: t != "")


def food_category(tags_text: Column) -> Column:
    tags = _tags(tags_text)
    expr = None
    for bucket, words in CATEGORY_RULES:
        hit = F.exists(tags, _contains_any(words))
        expr = F.when(hit, F.lit(bucket)) if expr is None else expr.when(hit, F.lit(bucket))
    return F.when(tags_text.isNull(), F.lit(OTHER)).otherwise(F.coalesce(expr, F.lit(OTHER)))


def _contains_any(words: list[str]):
    def pred(tag: Column) -> Column:
        cond = tag.contains(words[0])
        for w in words[1:]:
            cond = cond | tag.contains(w)
        return cond

    return pred


def _is_one_of(words: list[str]):
    def pred(word: Column) -> Column:
        return word.isin(words)

    return pred


def food_categories(clean: DataFrame) -> DataFrame:
    return clean.select("code", food_category(F.col("categories_tags")).alias("category"))


def nutrient_quadrants(clean: DataFrame, protein: float = 10, sugar: float = 5) -> DataFrame:
    """All four quadrants per bucket, from one grouped pass with conditional counts."""
    high_p = F.col("proteins_100g") >= protein
    low_s = F.col("sugars_100g") < sugar
    conds = [high_p & low_s, high_p & ~low_s, ~high_p & low_s, ~high_p & ~low_s]
    agg = clean.withColumn("category", food_category(F.col("categories_tags"))).groupBy("category").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(f"_q{i}") for i, c in enumerate(conds)]
    )
    rows = F.array(*[F.struct(F.lit(q).alias("quadrant"), F.col(f"_q{i}").alias("products")) for i, q in enumerate(QUADRANTS)])
    return agg.select("category", "_n", F.inline(rows)).select(
        "category", "quadrant", "products", (F.col("products") / F.col("_n")).alias("share")
    )


def market_gap(clean: DataFrame, protein: float = 10, sugar: float = 5) -> DataFrame:
    target = (F.col("proteins_100g") >= protein) & (F.col("sugars_100g") < sugar)
    per_bucket = (
        clean.withColumn("category", food_category(F.col("categories_tags")))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("products"), F.count_if(target).alias("target_products"))
        .withColumn("gap_share", F.col("target_products") / F.col("products"))
    )
    best = per_bucket.agg(F.min(F.struct("gap_share", "category", "products", "target_products")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.category").alias("category"),
        F.col("b.products").alias("products"),
        F.col("b.target_products").alias("target_products"),
        F.col("b.gap_share").alias("gap_share"),
        F.lit(float(protein)).alias("protein_min_g"),
        F.lit(float(sugar)).alias("sugar_max_g"),
    )


def top_protein_sources(clean: DataFrame, k: int = 3, protein: float = 10) -> DataFrame:
    """Commonest protein sources in ingredients of high-protein products, once per product."""
    words = F.regexp_extract_all(F.lower(F.col("ingredients_text")), F.lit("[a-z]+"), 0)
    rich = clean.where((F.col("proteins_100g") >= protein) & F.col("ingredients_text").isNotNull()).select(words.alias("w"))
    agg = rich.agg(
        *[
            F.count_if(F.exists("w", _is_one_of(names))).alias(f"_s{i}")
            for i, (_, names) in enumerate(PROTEIN_SOURCES)
        ]
    )
    rows = F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"_s{i}").alias("products")) for i, (s, _) in enumerate(PROTEIN_SOURCES)])
    counts = agg.select(F.inline(rows)).where(F.col("products") > 0)
    return top_k(counts, k, [F.col("products").desc(), F.col("source").asc()]).select("rank", "source", "products")


# ---------------------------------------------------------------- jobs
def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_food_products(Tables(spark, data_dir)("food_products"))


def clean_food_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def food_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_categories(_clean(spark, data_dir))


def nutrient_quadrants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nutrient_quadrants(_clean(spark, data_dir))


def top_protein_sources_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_protein_sources(_clean(spark, data_dir), k)


def nutrition_market_gap_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cleaned products and the quadrant table, then names the gap."""
    out_dir = out_dir or new_output_dir(spark, "nutrition")
    _clean(spark, data_dir).write.mode("errorifexists").parquet(os.path.join(out_dir, "clean_food_products"))
    clean = spark.read.parquet(os.path.join(out_dir, "clean_food_products"))
    nutrient_quadrants(clean).write.mode("errorifexists").parquet(os.path.join(out_dir, "nutrient_quadrants"))
    return market_gap(clean)
