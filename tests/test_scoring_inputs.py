"""Scoring tests that need no trained model: features, split, encoding, deciles and metrics."""

import math
import random

import numpy as np
import pytest

from journeykit.runtime import create_local_df
from journeykit.scoring import features
from journeykit.sources.schemas import INT, LONG, TEXT, extend_schema, schema
from tests.builders import make_lead


def make_labelled_leads(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "string(id) AS prospect_id",
        "id AS record_no",
        "int(id % 4 = 0) AS converted_flag",
    )


def held_out(split_df) -> set[int]:
    return {row.record_no for row in split_df.filter("split_name = 'test'").collect()}


def test_falls_back_to_lead_file_only_when_no_leads_are_loaded(spark, star_of):
    id_schema = schema(record_no=LONG, prospect_id=TEXT, lead_number=LONG)
    profile_schema = extend_schema(id_schema, converted=INT, total_visits=TEXT)
    profiles_df = create_local_df(
        spark, [(1, "file", 5, 1, "many"), (2, "file", 5, 2, "3")], profile_schema
    )
    star_with_leads = star_of(crm_leads=[make_lead("crm")])

    (crm_row,) = features.build_dataset_or_fallback(
        star_with_leads, pytest.fail
    ).collect()
    (fallback_row,) = features.build_dataset_or_fallback(
        star_of(), lambda: profiles_df
    ).collect()

    assert crm_row.prospect_id == "crm"
    assert fallback_row == (1, "file", 5, 0.0, 0.0, 0.0, *["Unknown"] * 6, 1)


@pytest.fixture
def four_leads(star_of):
    visits = {"a": 1, "b": 5, "c": None, "later": 1000}
    profiles = [
        dict(
            prospect_id=prospect_id,
            total_visits=count,
            city=prospect_id[1:],
            page_views_per_visit=0.1,
        )
        for prospect_id, count in visits.items()
    ]
    star = star_of(
        crm_leads=[make_lead(prospect_id) for prospect_id in visits],
        lead_profiles=profiles,
    )
    return features.build_scoring_dataset(star)
