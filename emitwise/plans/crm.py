"""CRM extract: typed loads and account hierarchies.

``load_*`` read the header CSV files with fixed schemas; the raw tables hold
the same rows already parsed. ``ultimate_parents`` resolves each account's
subsidiary chain with pointer jumping: every round joins the current link
table with itself, doubling the distance covered, so a chain of length L
takes about log2(L) rounds of distributed joins and no account's chain is
walked row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emitwise.sources.tables import Warehouse, ensure_checkpoint_dir, read_table

PROJECT = "crm"
ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("year_established", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("employees", T.IntegerType()),
        T.StructField("office_location", T.StringType()),
        T.StructField("subsidiary_of", T.StringType()),
    ]
)
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("sales_price", T.IntegerType()),
    ]
)
SALES_TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("sales_agent", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("regional_office", T.StringType()),
    ]
)
_CSV = {"header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST"}


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts unchanged except that an empty ``subsidiary_of`` becomes NULL."""
    parent = F.when(F.col("subsidiary_of") != "", F.col("subsidiary_of"))
    return accounts.select(*[parent.alias(c) if c == "subsidiary_of" else F.col(c) for c in ACCOUNTS_SCHEMA.names])


def read_crm_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads one CRM CSV file with its fixed schema; a malformed line fails the load."""
    return spark.read.schema(schema).options(**_CSV).csv(path)


def load_crm(spark: SparkSession, accounts_path: str, products_path: str, teams_path: str, warehouse: Warehouse) -> DataFrame:
    """Loads the three CRM files into typed tables; returns the accounts table."""
    accounts = clean_accounts(read_crm_csv(spark, accounts_path, ACCOUNTS_SCHEMA))
    warehouse.replace(read_crm_csv(spark, products_path, PRODUCTS_SCHEMA), "crm", "products")
    warehouse.replace(read_crm_csv(spark, teams_path, SALES_TEAMS_SCHEMA), "crm", "sales_teams")
    return warehouse.replace(accounts, "crm", "accounts")


def ultimate_parents(accounts: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follows ``subsidiary_of`` links to the top of each account's chain.

    Returns account, ultimate_parent, depth and status: ``top`` (no parent),
    ``ok`` (the chain ends at a top account), ``dangling`` (the chain ends at
    a name missing from the table; the last existing account is the parent)
    or ``cycle`` (the chain repeats; parent and depth NULL).

    Every account points at its successor (its parent, when the parent is in
    the table) with distance 1; an account without successor is terminal and
    points at itself with distance 0. Each round replaces every pointer by its
    target's pointer and adds the distances, so after r rounds a pointer has
    covered up to 2^r links; chains cannot be longer than the number of
    accounts, so a pointer that has not reached a terminal by then is on a
    cycle. Rounds stop early once every pointer has settled, and each round
    is checkpointed to keep plans short.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    nodes = clean_accounts(accounts).select("account", F.col("subsidiary_of").alias("parent"))
    names = nodes.select(F.col("account").alias("_name"))
    nodes = nodes.join(names, nodes.parent == names._name, "left").select(
        "account",
        "parent",
        F.col("_name").isNotNull().alias("_has_succ"),
    )
    terminal = nodes.select(F.col("account").alias("_t"), (~F.col("_has_succ")).alias("_t_term"))
    links = nodes.select(
        "account",
        F.when(F.col("_has_succ"), F.col("parent")).otherwise(F.col("account")).alias("tgt"),
        F.when(F.col("_has_succ"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
    )
    links = links.join(terminal, links.tgt == terminal._t, "left").select(
        "account", "tgt", "dist", F.coalesce(F.col("_t_term"), F.lit(False)).alias("tgt_term")
    ).checkpoint(eager=True)
    total = links.count()
    rounds = 0
    while rounds < max_rounds and (1 << rounds) <= total and not links.where(~F.col("tgt_term")).isEmpty():
        step = links.select(
            F.col("account").alias("_a"),
            F.col("tgt").alias("_tgt"),
            F.col("dist").alias("_dist"),
            F.col("tgt_term").alias("_term"),
        )
        links = (
            links.join(step, links.tgt == step._a, "left")
            .select(
                "account",
                F.when(F.col("tgt_term"), F.col("tgt")).otherwise(F.col("_tgt")).alias("tgt"),
                F.when(F.col("tgt_term"), F.col("dist")).otherwise(F.col("dist") + F.col("_dist")).alias("dist"),
                F.when(F.col("tgt_term"), F.lit(True)).otherwise(F.col("_term")).alias("tgt_term"),
            )
            .checkpoint(eager=True)
        )
        rounds += 1
    ends = nodes.select(F.col("account").alias("_e"), F.col("parent").alias("_e_parent"))
    out = links.join(ends, links.tgt == ends._e, "left").join(
        nodes.select(F.col("account").alias("_s"), F.col("parent").alias("_own_parent")),
        F.col("account") == F.col("_s"),
        "left",
    )
    status = (
        F.when(F.col("_own_parent").isNull(), F.lit("top"))
        .when(~F.col("tgt_term"), F.lit("cycle"))
        .when(F.col("_e_parent").isNull(), F.lit("ok"))
        .otherwise(F.lit("dangling"))
    )
    return out.select(
        "account",
        F.when(F.col("tgt_term"), F.col("tgt")).alias("ultimate_parent"),
        F.when(F.col("tgt_term"), F.col("dist")).cast("int").alias("depth"),
        status.alias("status"),
    )


# ---------------------------------------------------------------- jobs


def account_ultimate_parent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolves every account of the raw CRM table to the top of its chain."""
    return ultimate_parents(read_table(spark, tables_dir, "crm_accounts"))


def crm_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the three already-parsed CRM tables as typed tables; returns the accounts."""
    wh = Warehouse.for_input(spark, PROJECT, tables_dir)
    wh.replace(read_table(spark, tables_dir, "crm_products").select(*PRODUCTS_SCHEMA.names), "crm", "products")
    wh.replace(read_table(spark, tables_dir, "sales_teams").select(*SALES_TEAMS_SCHEMA.names), "crm", "sales_teams")
    return wh.replace(clean_accounts(read_table(spark, tables_dir, "crm_accounts")), "crm", "accounts")
