"""The catalog: category and service lists, the public catalog, placeholder images.

Categories and services are small tables that do not grow with bookings: the
planner's size check broadcasts them into joins (falling back to a shuffle
join if they ever grow past the threshold), and they are ranked with plain
windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feastline.functions.ids import FALLBACK_RULE, IMAGE_RULES, image_for_rule, keyword_image as image_expr, keyword_rule
from feastline.functions.text import fold

CATEGORY_COLUMNS = ["category_id", "category_name", "description", "is_active", "created_at"]
SERVICE_COLUMNS = [
    "service_id", "category_id", "service_name", "description", "base_price", "unit", "image_url", "is_active",
    "created_at",
]


def category_list(categories: DataFrame) -> DataFrame:
    """Every category, inactive ones included, by id."""
    w = Window.orderBy("category_id")
    return categories.select(F.row_number().over(w).alias("position"), *CATEGORY_COLUMNS)


def service_list(services: DataFrame, categories: DataFrame) -> DataFrame:
    """Every service whose category exists, with the category name, by id."""
    cats = categories.select("category_id", "category_name")
    s = services.join(cats, "category_id", "inner")
    w = Window.orderBy("service_id")
    return s.select(
        F.row_number().over(w).alias("position"),
        "service_id", "category_id", "category_name", "service_name", "description", "base_price", "unit",
        "image_url", "is_active",
    )


def _active(c: str):
    return F.coalesce(F.col(c), F.lit(False))


def catalog_order():
    return [F.col("category_id"), fold("service_name"), F.col("service_id")]


def active_catalog(services: DataFrame, categories: DataFrame) -> DataFrame:
    """Active services in active categories, by category then folded name."""
    cats = categories.where(_active("is_active")).select(
        "category_id", "category_name", F.col("description").alias("category_description")
    )
    s = services.where(_active("is_active")).select(
        "service_id", "category_id", "service_name", F.col("description").alias("service_description"),
        "base_price", "unit", "image_url",
    )
    joined = s.join(cats, "category_id", "inner")
    w = Window.orderBy(*catalog_order())
    return joined.select(
        F.row_number().over(w).alias("position"),
        "category_id", "category_name", "category_description", "service_id", "service_name",
        "service_description", "base_price", "unit", "image_url",
    )


def catalog_grouped(services: DataFrame, categories: DataFrame) -> DataFrame:
    """The public catalog nested by category; categories without active services vanish."""
    flat = active_catalog(services, categories)
    item = F.struct(
        "position", "service_id", "service_name", "service_description", "base_price", "unit", "image_url"
    )
    grouped = flat.groupBy("category_id", "category_name", "category_description").agg(
        F.sort_array(F.collect_list(item)).alias("_items")
    )
    return grouped.select(
        "category_id", "category_name", "category_description",
        F.transform(
            "_items",
            lambda x: F.struct(
                x["service_id"].alias("service_id"),
                x["service_name"].alias("service_name"),
                x["service_description"].alias("service_description"),
                x["base_price"].alias("base_price"),
                x["unit"].alias("unit"),
                x["image_url"].alias("image_url"),
            ),
        ).alias("services"),
    )


def keyword_image(services: DataFrame, rules=IMAGE_RULES, fallback: int = FALLBACK_RULE, image=image_for_rule) -> DataFrame:
    """The first matching keyword rule for each service name and its image."""
    return services.select(
        "service_id",
        keyword_rule(F.col("service_name"), rules, fallback).alias("rule"),
        image_expr(F.col("service_name"), rules, fallback, image).alias("image_url"),
    )


def backfill_images(services: DataFrame, rules=IMAGE_RULES, fallback: int = FALLBACK_RULE, image=image_for_rule) -> DataFrame:
    """Fill null or empty image urls from the keyword rules; other values stay."""
    blank = F.col("image_url").isNull() | (F.col("image_url") == "")
    filled = F.when(blank, image_expr(F.col("service_name"), rules, fallback, image)).otherwise(F.col("image_url"))
    return services.withColumn("image_url", filled).select(*services.columns)


# Reference SQL (DuckDB dialect) for the flat results above.
CATEGORY_LIST_SQL = """
select row_number() over (order by category_id)::int as position, category_id, category_name, description,
       is_active, created_at
from service_categories
"""

SERVICE_LIST_SQL = """
select row_number() over (order by s.service_id)::int as position, s.service_id, s.category_id, c.category_name,
       s.service_name, s.description, s.base_price, s.unit, s.image_url, s.is_active
from services s join service_categories c on c.category_id = s.category_id
"""

ACTIVE_CATALOG_SQL = """
select row_number() over (order by s.category_id, rtrim(lower(s.service_name), ' '), s.service_id)::int as position,
       s.category_id, c.category_name, c.description as category_description, s.service_id, s.service_name,
       s.description as service_description, s.base_price, s.unit, s.image_url
from services s join service_categories c on c.category_id = s.category_id
where s.is_active and c.is_active
"""

KEYWORD_IMAGE_SQL = """
with r as (
  select service_id, lower(service_name) as n from services
), k as (
  select service_id,
    case when n like '%wedding%' then 1 when n like '%birthday%' then 2 when n like '%baptismal%' then 3
         when n like '%family%' or n like '%reunion%' then 4 when n like '%buffet%' then 5
         when n like '%chafing%' then 6 when n like '%crew%' then 7 when n like '%cake%' then 8
         when n like '%pastry%' then 9 when n like '%drink%' or n like '%juice%' then 10
         when n like '%dessert%' then 11 when n like '%table%' and n not like '%tablecloth%' then 12
         when n like '%chair%' then 13 when n like '%tablecloth%' then 14
         when n like '%plates%' or n like '%glasses%' then 15 when n like '%cutlery%' then 16
         when n like '%tray%' then 17 else 18 end as rule
  from r
)
select service_id, rule::int as rule,
       'img/rule-' || (case when rule in (4, 5, 18) then 5 else rule end) || '.jpg' as image_url
from k
"""

CATALOG_GROUPED_SQL = """
with flat as (
  select s.category_id, c.category_name, c.description as category_description, s.service_id, s.service_name,
         s.description as service_description, s.base_price, s.unit, s.image_url
  from services s join service_categories c on c.category_id = s.category_id
  where s.is_active and c.is_active
)
select category_id, category_name, category_description,
       list({'service_id': service_id, 'service_name': service_name, 'service_description': service_description,
             'base_price': base_price, 'unit': unit, 'image_url': image_url}
            order by rtrim(lower(service_name), ' '), service_id) as services
from flat group by category_id, category_name, category_description
"""

BACKFILL_IMAGES_SQL = """
with k as (""" + KEYWORD_IMAGE_SQL + """)
select s.service_id, s.service_name,
       case when s.image_url is null or s.image_url = '' then k.image_url else s.image_url end as image_url
from services s join k on k.service_id = s.service_id
"""
