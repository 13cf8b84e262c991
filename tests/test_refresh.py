"""The one-pass refresh equals its steps run one by one."""

from breachwatch.operators.windows import month_spine
from breachwatch.plans.enrich import enrichment_updates, merge_enrichment
from breachwatch.plans.ingest import merge_breaches, merge_catalog
from breachwatch.plans.marts import training_rows
from breachwatch.plans.model import rank_risks, score, train_high_impact
from breachwatch.plans.refresh import refresh_all
from breachwatch.plans.reports import newest_rows
from breachwatch.plans.staging import stage_breaches, stage_kev
from breachwatch.session import DEFAULT_AS_OF, DEFAULT_NOW
from breachwatch.sources.tables import TableStore, load
from tests_support import data_dir
from tests_support import sorted_rows


def test_landed_to_top_risks_equals_its_steps(spark, workspace):
    d = data_dir("sf0.001")
    risks, metrics = refresh_all(spark, TableStore(spark, workspace), d, DEFAULT_AS_OF, DEFAULT_NOW)
    breaches = merge_breaches(load(spark, d, "breach_store"), load(spark, d, "breach_batches"))
    catalog = merge_catalog(load(spark, d, "kev_store"), load(spark, d, "kev_entries"))
    staged_kev = stage_kev(catalog, DEFAULT_NOW)
    enriched = merge_enrichment(load(spark, d, "cve_store"),
                                enrichment_updates(staged_kev, load(spark, d, "nvd_responses"), 2000), DEFAULT_NOW)
    training = training_rows(stage_breaches(breaches, DEFAULT_NOW), staged_kev, enriched,
                             month_spine(spark, DEFAULT_AS_OF))
    run = train_high_impact(training)
    expected = rank_risks(score(run.fitted.model, newest_rows(training, 2000)), 25)
    assert sorted_rows(risks) == sorted_rows(expected)
    assert metrics["n_train"] + metrics["n_test"] == training.count()
