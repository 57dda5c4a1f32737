"""The physical plans the batch jobs should have."""

import pytest

from cityflow.plans import rides, scores, topic, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") \
        + plan.count("Exchange SinglePartition")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_popular_places_one_shuffle_and_pushdown(spark, folder):
    df = rides.popular_places(spark, folder)
    plan = _plan(df)
    assert _exchanges(plan) == 1
    assert "PushedFilters: [IsNotNull(start_lon)" in plan
    assert "passenger_cnt" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_word_count_one_shuffle(spark, folder):
    plan = _plan(words.batch_word_count(spark, folder))
    assert _exchanges(plan) == 1 and "partial_count" in plan


@pytest.mark.parametrize("job", [rides.popular_places, rides.cell_centres, words.running_word_count,
                                 scores.score_averages, topic.ride_payload_decode,
                                 topic.popular_places_exactly_once, topic.late_ride_messages])
def test_no_python_in_batch_plans(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan
