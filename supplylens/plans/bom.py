"""Bill-of-materials jobs: requirements, summaries, id and name repairs, kit extension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.columns import drop_id_segment
from supplylens.operators.bom import explode_bom, lines_without_bom, multi_level_requirements
from supplylens.operators.lines import broadcast_if_bounded, order_lines
from supplylens.operators.windows import continue_sequence
from supplylens.plans.sql_common import LINES_CTE, with_ctes
from supplylens.sources.catalog import table_schema


def component_requirements(order_header: DataFrame, order_item: DataFrame, bom_line: DataFrame) -> DataFrame:
    """Single-level component requirements of every sales line at its fulfilling plant."""
    return explode_bom(order_lines(order_header, order_item), bom_line)


def lines_without_bom_count(order_header: DataFrame, order_item: DataFrame, bom_line: DataFrame) -> DataFrame:
    """One row: how many sales lines have no bill of materials at their plant."""
    missing = lines_without_bom(order_lines(order_header, order_item), bom_line)
    return missing.agg(F.count("*").alias("lines_without_bom"))


LINES_WITHOUT_BOM_SQL = with_ctes(LINES_CTE) + """
SELECT COUNT(*) AS lines_without_bom FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM bom_line b WHERE b.product_id = l.product_id AND b.site_id = l.location_id)
"""

EXPLODE_BOM_SQL = with_ctes(LINES_CTE) + """
SELECT l.order_id, l.line_number, l.product_id, b.site_id, b.bom_id, b.component_product_id,
       CAST(trunc(l.quantity * b.component_quantity_per) AS BIGINT) AS required_quantity
FROM lines l JOIN bom_line b ON b.product_id = l.product_id AND b.site_id = l.location_id
"""


def multi_level_bom_explosion(order_header: DataFrame, order_item: DataFrame, bom_line: DataFrame) -> DataFrame:
    """Leaf-component requirements per plant, order month and component through every BOM level."""
    return multi_level_requirements(order_lines(order_header, order_item), bom_line)


MULTI_LEVEL_BOM_EXPLOSION_SQL = "WITH RECURSIVE " + with_ctes(LINES_CTE, """
flat(product_id, site_id, component_product_id, per, depth) AS (
  SELECT product_id, site_id, component_product_id, CAST(component_quantity_per AS DECIMAL(38,12)), 1 FROM bom_line
  UNION ALL
  SELECT f.product_id, f.site_id, b.component_product_id, CAST(f.per * b.component_quantity_per AS DECIMAL(38,12)),
         f.depth + 1
  FROM flat f JOIN bom_line b ON b.product_id = f.component_product_id AND b.site_id = f.site_id
  WHERE f.depth < 20),
leaf AS (SELECT * FROM flat f WHERE NOT EXISTS (SELECT 1 FROM bom_line b WHERE b.product_id = f.component_product_id
                                                 AND b.site_id = f.site_id)),
d AS (SELECT product_id, location_id AS site_id, year_month, SUM(COALESCE(quantity, 0)) AS units FROM lines
      GROUP BY ALL)""").removeprefix("WITH ") + """
SELECT d.site_id, d.year_month, l.component_product_id, CAST(SUM(d.units * l.per) AS DECIMAL(38,4)) AS required_quantity
FROM d JOIN leaf l ON l.product_id = d.product_id AND l.site_id = d.site_id GROUP BY ALL
"""


def bom_summary(bom_line: DataFrame) -> DataFrame:
    """Per parent item: BOM lines, distinct components and sites, first name and sorted component list.

    The component list is built from the distinct (parent, component) pairs, whose
    count per parent is bounded by the parts master, not by the data volume.
    """
    per = bom_line.groupBy("product_id").agg(
        F.count("*").alias("bom_lines"), F.count_distinct("component_product_id").alias("components"),
        F.count_distinct("site_id").alias("sites"), F.min_by("bom_name", "bom_id").alias("first_name"))
    comps = (bom_line.select("product_id", "component_product_id").distinct().groupBy("product_id")
             .agg(F.array_join(F.array_sort(F.collect_list("component_product_id")), ",").alias("component_list")))
    return per.join(comps, "product_id").select("product_id", "bom_lines", "components", "sites", "first_name",
                                                "component_list")


BOM_SUMMARY_SQL = """
SELECT product_id, COUNT(*) AS bom_lines, COUNT(DISTINCT component_product_id) AS components,
       COUNT(DISTINCT site_id) AS sites, arg_min(bom_name, bom_id) AS first_name,
       array_to_string(list_sort(list_distinct(list(component_product_id))), ',') AS component_list
FROM bom_line GROUP BY 1
"""


def repair_bom_ids(bom_line: DataFrame) -> DataFrame:
    """Drop the site segment from ids of exactly five parts (BOM-X-P01-S1-001 -> BOM-X-P01-001)."""
    return bom_line.withColumn("bom_id", drop_id_segment("bom_id", 4, 5))


BOM_ID_REPAIR_SQL = """
SELECT CASE WHEN len(string_split(bom_id, '-')) = 5
            THEN array_to_string(list_concat(string_split(bom_id, '-')[1:3], string_split(bom_id, '-')[5:5]), '-')
            ELSE bom_id END AS bom_id,
       bom_name, product_id, site_id, production_process_id, component_product_id, component_quantity_per,
       component_quantity_uom, supplier_id, component_category, is_critical
FROM bom_line
"""

# Phrase marking genuine parts in BOM names, removed during name clean-up.
GENUINE_PARTS_PHRASE = "（純正部品）"


def normalize_bom_names(bom_line: DataFrame, product_master: DataFrame,
                        phrase: str = GENUINE_PARTS_PHRASE) -> DataFrame:
    """Remove ``phrase``, then replace a leading model name with the parent product id, once.

    The model name is the first word of the parent's product name, words split on
    any white space including the ideographic space (U+3000); the comparison is
    case-insensitive.
    """
    words = F.split(F.trim(F.regexp_replace(F.col("product_name"), r"[\s\p{Z}]+", " ")), " ", 2)
    models = broadcast_if_bounded(product_master.select(
        "product_id", F.when(F.size(words) > 0, words[0]).alias("_model"), F.col("product_id").alias("_code")))
    cleaned = F.replace(F.col("bom_name"), F.lit(phrase), F.lit(""))
    joined = bom_line.join(models, "product_id", "left").withColumn("_clean", cleaned)
    model_len = F.length("_model")
    starts = (F.col("_model").isNotNull() & (model_len > 0)
              & (F.lower(F.substring("_clean", 1, model_len)) == F.lower(F.col("_model"))))
    renamed = F.concat(F.col("_code"), F.expr("substring(_clean, length(_model) + 1)"))
    return joined.select("bom_id", "bom_name", F.when(starts, renamed).otherwise(F.col("_clean"))
                         .alias("normalized_name"))


NORMALIZE_BOM_NAMES_SQL = f"""
WITH m AS (SELECT product_id,
                  split_part(trim(regexp_replace(product_name, '[\\s\\p{{Z}}]+', ' ', 'g')), ' ', 1) AS model
           FROM product_master),
b AS (SELECT l.bom_id, l.bom_name, replace(l.bom_name, '{GENUINE_PARTS_PHRASE}', '') AS clean, m.model, m.product_id AS code
      FROM bom_line l LEFT JOIN m ON l.product_id = m.product_id)
SELECT bom_id, bom_name,
       CASE WHEN model IS NOT NULL AND length(model) > 0 AND lower(left(clean, length(model))) = lower(model)
            THEN code || substr(clean, length(model) + 1) ELSE clean END AS normalized_name
FROM b
"""


# Kit class fitted to each body type (the hierarchy's second segment).
BODY_KIT_CLASS: dict[str, str] = {
    "hatch": "compact", "coupe": "compact", "van": "minivan", "wagon": "minivan", "suv": "suv",
    "sedan": "premium",
}
KIT_PROCESS = "ASM"


def extend_bom_kits(bom_line: DataFrame, product_master: DataFrame, kit_parts: DataFrame,
                    body_kit_class: dict[str, str] | None = None) -> DataFrame:
    """Add each vehicle's interior and suspension kit lines at its first plant.

    ``kit_parts`` lists, per kit class, the parts of its kits: kit_class, part_id,
    quantity, uom. A vehicle's kit class comes from its body type; its first plant
    and name come from its first BOM row (smallest id) and its product name. New
    lines get ids ``BOM-<vehicle>-<site>-<n>`` continuing the largest numeric id
    suffix of the BOM, names ``<vehicle name> 組立工程 - <part name>`` and process
    ids ``PROC-<vehicle>-ASM-<site>``.
    """
    classes = body_kit_class if body_kit_class is not None else BODY_KIT_CLASS
    body = F.lower(F.trim(F.element_at(F.split(F.col("item_hierarchy"), "/"), 2)))
    kit_class = F.try_element_at(F.create_map(*[x for k, v in classes.items() for x in (F.lit(k), F.lit(v))]), body)
    vehicles = (product_master.filter(F.col("item_group") == "finished_vehicle")
                .select("product_id", F.trim("product_name").alias("vehicle_name"), kit_class.alias("kit_class")))
    first = bom_line.groupBy("product_id").agg(F.min_by("site_id", "bom_id").alias("site_id"))
    names = broadcast_if_bounded(product_master.select(F.col("product_id").alias("part_id"),
                                                       F.trim("product_name").alias("part_name")))
    rows = (first.join(vehicles, "product_id").join(kit_parts, "kit_class").join(names, "part_id", "left")
            .select("product_id", "site_id", "vehicle_name", "part_id", "part_name", "quantity", "uom"))
    numbered = continue_sequence(bom_line.select("bom_id"), "bom_id", rows, ["product_id", "site_id", "part_id"],
                                 prefix="", width=3, name="_n")
    schema = table_schema("bom_line")
    values = {
        "bom_id": F.concat_ws("-", F.lit("BOM"), F.col("product_id"), F.col("site_id"), F.col("_n")),
        "bom_name": F.concat(F.coalesce(F.col("vehicle_name"), F.col("product_id")), F.lit(" 組立工程 - "),
                             F.coalesce(F.col("part_name"), F.col("part_id"))),
        "product_id": F.col("product_id"), "site_id": F.col("site_id"),
        "production_process_id": F.concat_ws("-", F.lit("PROC"), F.col("product_id"), F.lit(KIT_PROCESS),
                                             F.col("site_id")),
        "component_product_id": F.col("part_id"), "component_quantity_per": F.col("quantity"),
        "component_quantity_uom": F.col("uom"),
    }
    return numbered.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])

