"""How often the award jobs shuffle whole rows; each time moves all steps of the log."""

from __future__ import annotations

from stridewise.operators import awards as aw
from tests.test_edge_cases import Logs
from tests.test_scan import optimized


def test_award_stream_shuffles_steps_once_after_enrichment(spark):
    run = Logs().step(9000).run(spark)
    for awards in (run.nonzero_awards, run.nonzero_replay):
        assert optimized(awards).count("RepartitionByExpression") == 1
        assert [r.points for r in awards.collect()] == [3]
