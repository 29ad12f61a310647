"""Test the CLI commands that need no warehouse. The refresh tests cover the rest."""

import pytest

from pumpledger.cli import available_queries, main
from pumpledger.queries import plain_sql
from pumpledger.sources.landing import STANDARD_FUEL_TYPES, Landing
from tests.comparing import assert_matches_sql, assert_rows_equal


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == available_queries().keys()


def test_query_writes_full_result(spark, odd_archive, tmp_path):
    output_path = str(tmp_path / "result")
    main(["query", "sequence_conflicts", odd_archive, "--output", output_path])
    statement = plain_sql.load_statement("sequence_conflicts")
    assert_matches_sql(spark.read.parquet(output_path), odd_archive, statement)


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_seed_writes_standard_fuel_lookup(spark, tmp_path):
    main(["seed", str(tmp_path)])
    assert_rows_equal(
        Landing(str(tmp_path)).read_fuel_types(spark), STANDARD_FUEL_TYPES
    )
