"""Keyed-text stages: a run writes them, the scanner reads back the same values, restarts finish runs."""

from tests.helpers import lines_df
from tests.test_golden import GOLDEN
from wordbond.plans import core
from wordbond.plans.runs import RunArgs, run_stages


def _run(spark, scratch, min_pmi=1.0, rel_min=0.188):
    run = RunArgs(min_pmi, rel_min, "eng", False)
    out = f"{scratch}/runs/eng/run-000001"
    result = run_stages(spark, core.clean_records(lines_df(spark, GOLDEN)), run, out)
    return result, out


def test_word_index_text_layout(spark, scratch):
    _, out = _run(spark, scratch)
    lines = {r.value for r in spark.read.text(f"{out}/engoutput1").collect()}
    assert "tea 1990\t3#16#tea cup 1990(0#Strong tea 1990(1,green tea 1990(5,strong tea 1990(10" in lines
    assert "cup 1990\t0#3#0#tea cup 1990(3" in lines
