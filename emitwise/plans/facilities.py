"""Facility emissions warehouse: CSV file to bronze, silver, star schema.

Layers:

* bronze: every line typed to the 27-column schema; lines that do not type
  are kept apart with the reason (one pass writes both, partitioned by
  ``load_status``).
* silver: rows without a registry id (``frs_id``) dropped, then the registry
  id retyped as a whole number (an unreadable id survives as NULL).
* gold: ``dim_facilities`` (one row per silver row, dense key in facility id
  order), ``dim_industries`` (distinct code/subpart/sector triples, dense key
  in code order) and ``fact_emissions`` (each silver row once per dimension
  row of its facility id, keys swapped in).

The dense keys come from :func:`emitwise.operators.ordered.ordered_stats`,
which numbers rows in parallel ranges instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emitwise.functions.scalars import hash_key, to_whole_number
from emitwise.operators.graph import components
from emitwise.operators.ordered import ROW_NUMBER, ordered_stats
from emitwise.operators.relational import delete_where, retype_column
from emitwise.sources.csv import REJECT_REASON, csv_preview, read_text_csv, type_fields
from emitwise.sources.tables import Warehouse, read_table, write_and_read

# The 27 fields of a facility emissions file, in file order, with target types.
MEASURES = [
    "total_reported_direct_emissions",
    "co2_emissions_non_biogenic",
    "methane_ch4_emissions",
    "nitrous_oxide_n2o_emissions",
    "hfc_emissions",
    "pfc_emissions",
    "sf6_emissions",
    "nf3_emissions",
    "other_fully_fluorinated_ghg_emissions",
    "hfe_emissions",
    "very_short_lived_compounds_emissions",
    "other_ghgs_metric_tons_co2e",
    "biogenic_co2_emissions_metric_tons",
    "stationary_combustion",
]
FACILITY_SCHEMA = [
    ("facility_id", "bigint"),
    ("frs_id", "string"),
    ("facility_name", "string"),
    ("city", "string"),
    ("state", "string"),
    ("zip_code", "string"),
    ("address", "string"),
    ("county", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("primary_naics_code", "bigint"),
    ("industry_type_subparts", "string"),
    ("industry_type_sectors", "string"),
    *[(m, "double") for m in MEASURES],
]
FACILITY_COLUMNS = [c for c, _ in FACILITY_SCHEMA]
SILVER_COLUMNS = [c for c in FACILITY_COLUMNS if c != "frs_id"] + ["frs_id"]
DIM_FACILITY_COLUMNS = [
    "facility_id",
    "frs_id",
    "facility_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county",
    "latitude",
    "longitude",
]
INDUSTRY_TRIPLE = ["primary_naics_code", "industry_type_subparts", "industry_type_sectors"]
# The gases of the fact table, one column each.
GASES = [
    "co2_emissions_non_biogenic",
    "methane_ch4_emissions",
    "nitrous_oxide_n2o_emissions",
    "hfc_emissions",
    "pfc_emissions",
    "sf6_emissions",
    "nf3_emissions",
]
FACT_MEASURES = ["total_reported_direct_emissions", *GASES]

LOAD_STATUS = "load_status"
PROJECT = "facilities"
EARTH_KM = 6371.0


# ---------------------------------------------------------------- bronze


def tag_rows(text_rows: DataFrame) -> DataFrame:
    """Typed columns plus ``reject_reason``, ``raw_fields`` and ``load_status``.

    ``raw_fields`` keeps the original text of a rejected row as JSON.
    """
    raw_json = F.to_json(F.struct(*text_rows.columns))
    typed = type_fields(text_rows.withColumn("_raw_fields", raw_json), FACILITY_SCHEMA, keep=["_raw_fields"])
    rejected = F.col(REJECT_REASON).isNotNull()
    return typed.select(
        *FACILITY_COLUMNS,
        REJECT_REASON,
        F.when(rejected, F.col("_raw_fields")).alias("raw_fields"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias(LOAD_STATUS),
    )


def _totals(kept: Column | None = None, prefix: str = "") -> list[Column]:
    """Row count and reported emissions of the rows that are ``kept`` (all by default)."""
    value = F.col("total_reported_direct_emissions")
    kept = F.lit(True) if kept is None else kept
    return [F.count_if(kept).alias(f"{prefix}rows"), F.sum(F.when(kept, value)).alias(f"{prefix}emissions")]


def load_bronze(text_rows: DataFrame, warehouse: Warehouse, seen: Observation | None = None) -> DataFrame:
    """Types the rows of a facility file and writes the bronze layer in one pass.

    Writes ``bronze/facility_emissions_load`` partitioned by ``load_status``:
    ``accepted`` holds the typed rows, ``rejected`` the rows that failed
    typing with ``reject_reason`` and their original fields in ``raw_fields``.
    Returns the accepted rows (the bronze table). ``seen`` gets the totals of all lines and of the accepted ones.
    """
    rows = tag_rows(text_rows)
    if seen is not None:
        rows = rows.observe(seen, *_totals(), *_totals(F.col(LOAD_STATUS) == "accepted", "accepted_"))
    warehouse.replace(rows, "bronze", "facility_emissions_load", partition_by=LOAD_STATUS)
    return bronze_table(warehouse)


def read_facility_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads facility emissions CSV files as 27 text fields per line."""
    return read_text_csv(spark, path, FACILITY_COLUMNS)


def preview_facility_files(spark: SparkSession, path: str) -> DataFrame:
    """The first three fields of every line, untyped, null tokens as NULL."""
    return csv_preview(spark, path, ["facility_id", "frs_id", "facility_name"])


def bronze_table(warehouse: Warehouse) -> DataFrame:
    """The accepted rows of the last bronze load, with the 27 typed columns."""
    load = warehouse.read("bronze", "facility_emissions_load")
    return load.where(F.col(LOAD_STATUS) == "accepted").select(*FACILITY_COLUMNS)


def rejected_lines(warehouse: Warehouse) -> DataFrame:
    """The lines the last bronze load set aside, with the reason."""
    load = warehouse.read("bronze", "facility_emissions_load")
    return load.where(F.col(LOAD_STATUS) == "rejected").select("raw_fields", REJECT_REASON)


def bronze_rows(text_rows: DataFrame) -> DataFrame:
    """The accepted typed rows of ``text_rows``, without writing anything."""
    return tag_rows(text_rows).where(F.col(LOAD_STATUS) == "accepted").select(*FACILITY_COLUMNS)


# ---------------------------------------------------------------- silver


def silver_clean(bronze: DataFrame) -> DataFrame:
    """Drops rows without ``frs_id``, then retypes it as BIGINT, moved last.

    The drop comes first, so an id that is present but unreadable (``n/a``)
    survives as NULL; scientific text such as ``1.10000001234E+11`` is read
    exactly.
    """
    kept = delete_where(bronze.select(*SILVER_COLUMNS), F.col("frs_id").isNull())
    return retype_column(kept, "frs_id", to_whole_number("frs_id"))


# ---------------------------------------------------------------- gold


def dim_facilities(silver: DataFrame) -> DataFrame:
    """One row per silver row with ``facility_id_int`` = 1..n in facility id order.

    NULL ids come last; rows with equal ids get consecutive numbers.
    """
    numbered = ordered_stats(
        silver.select(*DIM_FACILITY_COLUMNS),
        [],
        "facility_id",
        descending=False,
        nulls_largest=True,
        outputs=[ROW_NUMBER],
    )
    return numbered.withColumnRenamed(ROW_NUMBER, "facility_id_int")


def dim_industries(silver: DataFrame) -> DataFrame:
    """Distinct (code, subparts, sectors) triples, numbered 1..m in code order.

    NULL is a value of its own and text is compared exactly.
    """
    triples = silver.select(*INDUSTRY_TRIPLE).distinct()
    numbered = ordered_stats(
        triples, [], "primary_naics_code", descending=False, nulls_largest=True, outputs=[ROW_NUMBER]
    )
    return numbered.withColumnRenamed(ROW_NUMBER, "industry_type_id")


def _complete_rows(silver: DataFrame) -> DataFrame:
    """Silver rows whose facility id and industry triple are all present."""
    cond = F.col("facility_id").isNotNull()
    for c in INDUSTRY_TRIPLE:
        cond = cond & F.col(c).isNotNull()
    return silver.where(cond)


def fact_emissions(silver: DataFrame, facilities: DataFrame, industries: DataFrame) -> DataFrame:
    """Swaps each complete silver row's facility id and triple for surrogate keys.

    A facility id on k silver rows matches k dimension rows, so it yields k*k
    fact rows; NULL keys never match.
    """
    s = _complete_rows(silver).select("facility_id", *INDUSTRY_TRIPLE, *FACT_MEASURES)
    f = facilities.select("facility_id", F.col("facility_id_int").alias("facility_id_pk"))
    i = industries.select(*INDUSTRY_TRIPLE, F.col("industry_type_id").alias("industry_type_pk"))
    return s.join(f, "facility_id").join(i, INDUSTRY_TRIPLE).select("facility_id_pk", "industry_type_pk", *FACT_MEASURES)


def star_from_tables(fact: DataFrame, facilities: DataFrame, industries: DataFrame) -> DataFrame:
    """The fact joined to both dimensions: name and state, sector, direct emissions."""
    f = facilities.select(F.col("facility_id_int").alias("facility_id_pk"), "facility_name", "state")
    i = industries.select(F.col("industry_type_id").alias("industry_type_pk"), "industry_type_sectors")
    return fact.join(f, "facility_id_pk").join(i, "industry_type_pk").select(
        "state", "facility_name", "industry_type_sectors", "total_reported_direct_emissions"
    )


def star(silver: DataFrame) -> DataFrame:
    """The report input without materialising the surrogate keys.

    Each fact row pairs a complete silver row (sector, emissions) with a
    silver row of the same facility id (name, state), which is exactly what
    joining the fact to its two dimensions gives. Reports never read the keys
    themselves, so this plan skips numbering and the two lookups.
    """
    s = _complete_rows(silver).select("facility_id", "industry_type_sectors", "total_reported_direct_emissions")
    d = silver.where(F.col("facility_id").isNotNull()).select("facility_id", "facility_name", "state")
    return s.join(d, "facility_id").select(
        "state", "facility_name", "industry_type_sectors", "total_reported_direct_emissions"
    )


def gas_long(fact: DataFrame) -> DataFrame:
    """One row per fact row and gas with a non-NULL value (zero kept)."""
    long = fact.unpivot(["facility_id_pk", "industry_type_pk"], GASES, "gas", "emissions")
    return long.where(F.col("emissions").isNotNull())


# ---------------------------------------------------------------- prose steps


def site_master(bronze: DataFrame) -> DataFrame:
    """The site of every facility id: ids that share a registry id, directly or through others, are one site.

    ``site_id`` is the site's lowest facility id. Facilities without a readable registry id are sites of their own.
    """
    rows = bronze.where(F.col("facility_id").isNotNull()).select("facility_id", to_whole_number("frs_id").alias("registry_id")).distinct()
    rows = write_and_read(rows, "facility-registrations")
    links = rows.where(F.col("registry_id").isNotNull())
    lowest = links.groupBy("registry_id").agg(F.min("facility_id").alias("b"))
    roots = components(links.join(lowest, "registry_id").select(F.col("facility_id").alias("a"), "b"))
    sites = rows.join(roots.withColumnsRenamed({"node": "facility_id", "root": "site_id"}), "facility_id", "left")
    sites = sites.withColumn("site_id", F.coalesce("site_id", "facility_id"))
    counts = sites.groupBy("site_id").agg(
        F.count_distinct("facility_id").alias("site_facilities"), F.count_distinct("registry_id").alias("site_registrations")
    )
    return sites.select("facility_id", "site_id").distinct().join(counts, "site_id").select("facility_id", *counts.columns)


def hotspots(bronze: DataFrame, km: float = 10.0) -> DataFrame:
    """For every facility, how many others lie within ``km`` and what the area emits.

    A facility on several rows counts once, with its highest emissions. Places are compared as points in space,
    sorted into cubes of that size, so that poles and the 180th meridian need no care and only neighbouring
    cubes meet. Facilities at the same point are added up first. Two places in different cubes are compared
    once, in the later cube, and count for each other.
    """
    valid = bronze.where("facility_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    row = F.struct(F.col("total_reported_direct_emissions").alias("emissions"), "latitude", "longitude")
    facilities = write_and_read(valid.groupBy("facility_id").agg(F.max(row).alias("held")).select("facility_id", "held.*"), "facility-places")
    places = facilities.groupBy("latitude", "longitude").agg(F.count("*").alias("n"), F.sum("emissions").alias("total"))

    lat, lon = F.radians("latitude"), F.radians("longitude")
    side = km * 1.001 / EARTH_KM  # a little more than needed, for rounding
    axes = {"x": F.cos(lat) * F.cos(lon) / side, "y": F.cos(lat) * F.sin(lon) / side, "z": F.sin(lat) / side}
    cubes = places.withColumns({axis: F.floor(at) for axis, at in axes.items()})
    around = _cubes_to_search(places.withColumns({f"at_{axis}": at for axis, at in axes.items()}), list(axes), 1 / side)
    around = around.withColumnsRenamed({"latitude": "lat", "longitude": "lon", "n": "own_n", "total": "own_total"})

    half_lat, half_lon = (F.sin(F.radians(F.col(a) - F.col(b)) / 2) for a, b in (("latitude", "lat"), ("longitude", "lon")))
    across = half_lat * half_lat + F.cos(F.radians("lat")) * F.cos(lat) * half_lon * half_lon
    near = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(across))) <= km
    found = around.join(cubes, list(axes)).where(near)
    back = F.when(~F.col("at_home"), F.col("latitude"))  # within a cube, each of the two finds the other
    shares = found.select(F.stack(F.lit(2), "lat", "lon", "n", "total", back, "longitude", "own_n", "own_total").alias("latitude", "longitude", "n", "total"))
    areas = shares.where("latitude IS NOT NULL").groupBy("latitude", "longitude").agg(F.sum("n").alias("n"), F.sum("total").alias("area_emissions"))
    return facilities.join(areas, ["latitude", "longitude"]).select(
        "facility_id", "latitude", "longitude", "emissions", (F.col("n") - 1).alias("neighbours"), "area_emissions"
    )


def _cubes_to_search(places: DataFrame, axes: list[str], radius: float) -> DataFrame:
    """A row for each place and each cube, its own or a later one, that can hold places within one cube's side.

    ``at_x`` and so on give a place in cube sides from the centre of a globe with this ``radius``.
    """
    for axis, back in zip(axes, (0, 1, 1), strict=True):  # earlier cubes are left out
        places = places.withColumn(axis, F.explode(F.sequence(F.floor(f"at_{axis}") - back, F.floor(f"at_{axis}") + 1)))
    step = sum((F.col(axis) - F.floor(f"at_{axis}")) * weight for axis, weight in zip(axes, (9, 3, 1), strict=True))  # 0 at home, then in order
    gaps = [F.greatest(F.col(axis) - F.col(f"at_{axis}"), F.col(f"at_{axis}") - F.col(axis) - 1, F.lit(0.0)) for axis in axes]
    inner = [F.greatest(F.col(axis), -1 - F.col(axis)) for axis in axes]  # the cube's corner nearest to the centre
    on_surface = (sum(at * at for at in inner) <= radius**2 + 1) & (sum((at + 1) * (at + 1) for at in inner) >= radius**2 - 1)
    searched = places.where((step >= 0) & on_surface & (sum(gap * gap for gap in gaps) <= 1))
    return searched.withColumn("at_home", step == 0).drop(*[f"at_{axis}" for axis in axes])


def registration_dedup(silver: DataFrame) -> DataFrame:
    """One row per registry id: the one with the lowest facility id.

    NULL facility ids count as highest; rows without a registry id are all
    kept. One aggregation with partial aggregation, so a registry id shared
    by many rows costs no single large task.
    """
    order_key = F.struct(F.col("facility_id").isNull(), F.col("facility_id"))
    row = F.struct(*SILVER_COLUMNS)
    picked = (
        silver.where(F.col("frs_id").isNotNull())
        .groupBy("frs_id")
        .agg(F.min_by(row, order_key).alias("_row"))
        .select("_row.*")
    )
    return picked.unionByName(silver.where(F.col("frs_id").isNull()).select(*SILVER_COLUMNS))


def facility_industry_key(silver: DataFrame) -> DataFrame:
    """Adds a composite key of facility id and industry code (NULL equals NULL)."""
    return silver.select(
        "facility_id",
        "primary_naics_code",
        hash_key("facility_id", "primary_naics_code").alias("facility_industry_key"),
    )


# ---------------------------------------------------------------- runs


class FacilityLayers:
    """The tables of one warehouse build."""

    def __init__(self, warehouse: Warehouse, totals: dict[str, tuple[int, float | None]]):
        self.warehouse = warehouse
        self.totals = totals

    def audit(self) -> DataFrame:
        """Writes and returns ``audit/facility_load``: rows and emissions of each layer, compared with the file's."""
        of_file, previous, rows = self.totals["file"][1], None, []
        for step, (layer, (n, emissions)) in enumerate(self.totals.items(), 1):
            share = emissions / of_file * 100 if emissions is not None and of_file else None
            rows.append((step, layer, n, None if previous is None else n - previous, emissions, share))
            previous = n
        names = "step int, layer string, rows long, rows_change long, total_emissions double, pct_of_file double"
        return self.warehouse.replace(self.warehouse.spark.createDataFrame(rows, names), "audit", "facility_load")

    def bronze(self) -> DataFrame:
        return bronze_table(self.warehouse)

    def silver(self) -> DataFrame:
        return self.warehouse.read("silver", "facility_emissions")

    def dim_facilities(self) -> DataFrame:
        return self.warehouse.read("gold", "dim_facilities")

    def dim_industries(self) -> DataFrame:
        return self.warehouse.read("gold", "dim_industries")

    def fact(self) -> DataFrame:
        return self.warehouse.read("gold", "fact_emissions")


def build_warehouse(text_rows: DataFrame, warehouse: Warehouse) -> FacilityLayers:
    """File rows to bronze, silver, both dimensions and the fact, each written once.

    Every layer replaces its previous version and every later step reads the
    written layer, so a rerun yields the same tables, never appended copies.
    """
    load, cleaned, joined = Observation(), Observation(), Observation()  # totals gathered by the writes themselves
    bronze = load_bronze(text_rows, warehouse, load)
    silver = warehouse.replace(silver_clean(bronze).observe(cleaned, *_totals()), "silver", "facility_emissions")
    facilities = warehouse.replace(dim_facilities(silver), "gold", "dim_facilities")
    industries = warehouse.replace(dim_industries(silver), "gold", "dim_industries")
    warehouse.replace(fact_emissions(silver, facilities, industries).observe(joined, *_totals()), "gold", "fact_emissions")
    totals = {"file": (load.get["rows"], load.get["emissions"]), "bronze": (load.get["accepted_rows"], load.get["accepted_emissions"])}
    totals |= {layer: (seen.get["rows"], seen.get["emissions"]) for layer, seen in (("silver", cleaned), ("fact", joined))}
    return FacilityLayers(warehouse, totals)


def ghg_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw facility rows: one row per file line, 27 text fields."""
    return read_table(spark, tables_dir, "ghg_reports").select(*FACILITY_COLUMNS)


def silver_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows computed straight from the raw rows, as one lazy plan."""
    return silver_clean(bronze_rows(ghg_text_rows(spark, tables_dir)))


def star_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report star computed from the raw rows."""
    return star(silver_from_tables(spark, tables_dir))
