"""What support tickets are about, and what customers do after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.rounding import pct_rounded
from churnwise.operators import word_vectors as WV
from churnwise.session import source_tag, work_path
from churnwise.sources.customers import current_customers
from churnwise.sources.tables import read_table

THEMES = 6


def learn_ticket_vectors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A vector for every ticket with text, learned from all tickets' words.

    The words' vectors are stored as a table, with which ``text_vectors`` places later tickets in the same space.
    """
    tickets = read_table(spark, data_dir, "support_tickets").select("ticket_id", "body")
    path = output or work_path(spark, "tables", source_tag(spark, data_dir), "ticket_word_vectors")
    WV.learn_word_vectors(tickets, "ticket_id", "body").write.mode("overwrite").parquet(path)
    return WV.text_vectors(tickets, spark.read.parquet(path), "ticket_id", "body")


def complaint_themes(spark: SparkSession, data_dir: str, themes: int = THEMES, output: str | None = None) -> DataFrame:
    """Every ticket with letters, its theme, the theme's typical words and how many customers left after such a ticket.

    A customer counts if the ticket was opened before their latest export. The themes are stored as a table of their own.
    """
    tickets = read_table(spark, data_dir, "support_tickets").where(F.col("body").rlike(r"\p{L}"))
    found = WV.text_themes(tickets, "ticket_id", "body", themes).checkpoint()
    wrote = tickets.select("ticket_id", "customerID", "opened_at").join(found, "ticket_id")
    customers = current_customers(spark, data_dir).select("customerID", "exported_at", "Churn")
    after = (wrote.groupBy("theme", "customerID").agg(F.min("opened_at").alias("opened_at")).join(customers, "customerID")
             .where("opened_at <= exported_at").groupBy("theme")
             .agg(F.count(F.lit(1)).alias("num_customers"), F.coalesce(F.sum("Churn"), F.lit(0)).alias("left")))
    summary = (WV.theme_words(tickets, found, "ticket_id", "body").join(after, "theme", "left")
               .select("theme", "theme_words", F.coalesce("num_customers", F.lit(0)).cast("long").alias("num_customers"),
                       pct_rounded(F.col("left"), F.col("num_customers")).alias("churn_rate_pct")))
    path = output or work_path(spark, "tables", source_tag(spark, data_dir), "complaint_themes")
    summary.write.mode("overwrite").parquet(path)
    return found.join(F.broadcast(spark.read.schema(summary.schema).parquet(path)), "theme").select(
        "ticket_id", "theme", "theme_words", "num_customers", "churn_rate_pct")
