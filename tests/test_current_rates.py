"""The rates that later steps read are those of the clean observations, without what only ingestion needs."""

from panelcast.operators.ingest import current_observations
from panelcast.plans.workflow import Workflow
from tests.helpers import data_dir


def test_rates_are_those_of_the_clean_observations(spark):
    wf = Workflow(spark, data_dir("odd"), name="rates")
    assert wf.observations.columns == ["hotel_id", "stay_date", "occupancy_rate"]
    full = current_observations(wf.reports).select(*wf.observations.columns)
    assert sorted(map(tuple, wf.observations.collect())) == sorted(map(tuple, full.collect()))
