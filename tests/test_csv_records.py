"""Test reading synthetic CSV files with multiline records that cross input split boundaries."""

import csv
import random

import pytest
from pyspark.sql.types import StructType

from gradecast.session import settings
from gradecast.sources.csv_files import read_csv
from tests.support import rows_of

SCHEMA = "id int, a string, b string"


def random_field(rng: random.Random) -> str:
    if rng.random() < 0.4:
        return rng.choice(['5" disk', 'a "b" c', 'end"', "plain"])
    tokens = rng.choices(
        ["x", ",", '""', "\n", "\r\n", ',""', "é"], k=rng.randrange(1, 9)
    )
    return f'"{"".join(tokens)}"'


@pytest.mark.parametrize("split_bytes", [131, 1_000_000])
def test_records_match_sequential_parser_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    rng, expected = random.Random(split_bytes), []
    for file_index in range(2):
        ids = range(1000 * file_index, 1000 * file_index + 120)
        records = [
            f"{record_id},{random_field(rng)},{random_field(rng)}" for record_id in ids
        ]
        # This quoted field spans entire input splits, and its lines resemble CSV records.
        records[60] = f'{ids[60]},"' + '7,5"" disk,x\n' * 40 + '",last'
        csv_text = "".join(
            record + rng.choice(["\n", "\r\n"]) for record in ["id,a,b", *records]
        )
        csv_path = tmp_path / f"{file_index}.csv"
        csv_path.write_bytes(csv_text.encode())
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            expected += [
                (int(row["id"]), row["a"], row["b"]) for row in csv.DictReader(csv_file)
            ]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        actual = rows_of(read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA)))
    assert len(expected) == 240 and sorted(actual) == expected
