"""CSV round-trip tests for synthetic names containing line breaks."""

from ginigrid.sources.csv_tables import read_csv, write_csv
from tests.building import make_df

EDGE_CASE_NAMES = [
    "two\nlines",
    "a\r\nb",
    "lone\rreturn",
    "\n",
    'say "x",\n9,forged',
    " end\r",
    "plain",
    None,
]


def test_csv_round_trip_preserves_multiline_values(spark, tmp_path):
    schema = "id int, name string"
    path = f"{tmp_path}/table"
    write_csv(make_df(spark, schema, list(enumerate(EDGE_CASE_NAMES))), path)
    stored_df = read_csv(spark, path, schema)
    assert stored_df.count() == len(EDGE_CASE_NAMES)
    assert sorted(stored_df.collect()) == list(enumerate(EDGE_CASE_NAMES))
