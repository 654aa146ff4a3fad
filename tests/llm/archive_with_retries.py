"""Archive synthetic pages, failing the first attempt of every task after it finishes its work.

Task retries are configured per SparkContext, so the archive tests run this as a subprocess:

    python -m tests.llm.archive_with_retries FOLDER N_PAGES
"""

import sys

from pyspark import TaskContext

from ginigrid.llm import capture_index, gzip_members, warc
from ginigrid.llm.row_streams import map_rows
from ginigrid.session import build_session


def map_rows_and_fail_once(rows, step, schema):
    def fail_first_attempt(partition_rows):
        yield from step(partition_rows)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this attempt is lost on purpose")

    return map_rows(rows, fail_first_attempt, schema)


if __name__ == "__main__":
    folder, n_pages = sys.argv[1], int(sys.argv[2])
    warc.map_rows = capture_index.map_rows = gzip_members.map_rows = (
        map_rows_and_fail_once
    )
    spark = build_session("local[2,2]", {"spark.sql.shuffle.partitions": "2"})
    columns = (
        "id AS page_id",
        "concat('http://example.org/', id) AS url",
        "sha2(string(id), 256) AS html",
    )
    warc.write_archive(
        spark.range(n_pages).selectExpr(*columns), folder, max_file_bytes=9000
    )
