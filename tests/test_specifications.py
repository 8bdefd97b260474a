"""Every query expressible in SQL matches the result of its specification in DuckDB."""

import pytest

from gridhouse.catalog import QUERIES
from gridhouse.specifications import names, load_specification
from tests.support import DuckDbReference, collect_rows

# Some queries use a specification with a different name. Surrogate keys are not compared.
SPEC_BY_QUERY = {
    **{name: name for name in names() if name in QUERIES},
    "stream_generation_fact": "fact_energy_generation",
    "dim_reference_lists": "list_entries",
    "dim_power_plant": "plant_versions",
    "dim_substation": "substation_versions",
    "dim_transmission_line": "line_versions",
}

CASES = [
    pytest.param(query, folder, marks=pytest.mark.answer_of(query, folder))
    for query in SPEC_BY_QUERY
    for folder in ("messy_dir", "sample_dir")
]


@pytest.mark.parametrize(("query", "folder"), CASES, indirect=["folder"])
def test_query_matches_its_specification(query, folder, answer):
    if "surrogate_key" in answer.column_names:
        scope_columns = ["dimension"] if "dimension" in answer.column_names else []
        keys = collect_rows(answer.select(["surrogate_key", *scope_columns]))
        assert len(set(keys)) == len(keys) and keys[0][0] > 0
        answer = answer.drop_columns("surrogate_key")
    DuckDbReference(folder).assert_states(
        load_specification(SPEC_BY_QUERY[query]), answer
    )
