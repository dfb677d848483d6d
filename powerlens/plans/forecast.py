"""Jobs over scenario catalogs, curve downloads and actual imbalance prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from powerlens.operators import forecast as ops
from powerlens.plans.defaults import AS_OF
from powerlens.session import checkpoint_root, new_work_path
from powerlens.sources import curves as curve_src
from powerlens.sources import scenarios as scen_src
from powerlens.sources import tables


def parse_scenario_catalog(spark, tables_dir):
    return scen_src.parse_scenario_catalog(tables.read_table(spark, tables_dir, "scenario_catalogs"))


def rank_scenarios(spark, tables_dir):
    catalogs = scen_src.latest_catalogs(tables.read_table(spark, tables_dir, "scenario_catalogs"))
    return ops.rank_scenarios(scen_src.parse_scenario_catalog(catalogs))


def scenario_outlook(spark, tables_dir, as_of: date = AS_OF):
    catalogs = scen_src.latest_catalogs(tables.read_table(spark, tables_dir, "scenario_catalogs"))
    ranked = ops.with_ranks(scen_src.parse_scenario_catalog(catalogs))
    return ops.scenario_outlook(ranked, materialized_curves(spark, tables_dir), tables.imbalance(spark, tables_dir), as_of)


def scenario_accuracy(spark, tables_dir, as_of: date = AS_OF):
    return ops.scenario_accuracy(rank_scenarios(spark, tables_dir), curves(spark, tables_dir), tables.imbalance(spark, tables_dir), as_of)


def classify_scenarios(spark, tables_dir):
    return ops.classify_scenarios(rank_scenarios(spark, tables_dir))


def _defs_files(spark, d):
    return tables.read_table(spark, d, "curve_definitions"), tables.read_table(spark, d, "curve_files")


def select_curve_payloads(spark, tables_dir):
    return curve_src.select_curve_payloads(*_defs_files(spark, tables_dir))


def curves_from_year_rows(spark, tables_dir):
    return curve_src.curves_for_layout(*_defs_files(spark, tables_dir), "year_rows")


def curves_from_year_columns(spark, tables_dir):
    return curve_src.curves_for_layout(*_defs_files(spark, tables_dir), "year_columns")


def curves_from_year_index(spark, tables_dir):
    return curve_src.curves_for_layout(*_defs_files(spark, tables_dir), "year_index")


def curves(spark, tables_dir):
    """The curves table computed from the landed downloads (not written)."""
    return curve_src.ingest_forecast_curves(*_defs_files(spark, tables_dir))


def materialized_curves(spark, tables_dir):
    """The curves table checkpointed under the shared checkpoint folder.

    Jobs that use the curves more than once read this copy instead of parsing
    the downloads again; the checkpoint also cuts the lineage to the raw bodies.
    """
    checkpoint_root(spark)
    return curves(spark, tables_dir).checkpoint(eager=True)


def ingest_forecast_curves(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the curves table and a table of scenarios with no file or an empty curve.

    Returns the curves as stored. The issues table sits beside it in ``<output>/issues``.
    """
    out = output_path or new_work_path(spark, "curves")
    defs, files = _defs_files(spark, tables_dir)
    built = curve_src.ingest_forecast_curves(defs, files)
    built.write.parquet(f"{out}/curves")
    curve_src.curve_issues(defs, files).write.parquet(f"{out}/issues")
    return spark.read.schema(built.schema).parquet(f"{out}/curves").select("market", "zone", "scenario_id", "year", "price", "position")


def split_curve_horizon(spark, tables_dir, as_of: date = AS_OF):
    return ops.split_curve_horizon(curves(spark, tables_dir), as_of)


def curve_horizon_bands(spark, tables_dir, as_of: date = AS_OF):
    return ops.curve_horizon_bands(curves(spark, tables_dir), as_of)


def curve_first_year_change(spark, tables_dir, as_of: date = AS_OF):
    return ops.curve_first_year_change(curves(spark, tables_dir), as_of)


def annual_actuals(spark, tables_dir, as_of: date = AS_OF):
    return ops.annual_actuals(tables.imbalance(spark, tables_dir), as_of)


def curve_vs_year_to_date(spark, tables_dir, as_of: date = AS_OF):
    return ops.curve_vs_year_to_date(curves(spark, tables_dir), tables.imbalance(spark, tables_dir), as_of)


def forecast_vs_actuals(spark, tables_dir, as_of: date = AS_OF):
    return ops.forecast_vs_actuals(rank_scenarios(spark, tables_dir), curves(spark, tables_dir), tables.imbalance(spark, tables_dir), as_of)


def scenario_comparison(spark, tables_dir, as_of: date = AS_OF):
    return ops.scenario_comparison(rank_scenarios(spark, tables_dir), curves(spark, tables_dir), as_of)


def forecast_report(spark, tables_dir, as_of: date = AS_OF):
    c = materialized_curves(spark, tables_dir)
    return ops.forecast_report(rank_scenarios(spark, tables_dir), c, tables.imbalance(spark, tables_dir), as_of)


def curve_issues(spark, tables_dir):
    """Scenarios whose curve could not be built: no readable download, or a file no layout fits."""
    return curve_src.curve_issues(*_defs_files(spark, tables_dir))
