"""End-to-end tests of each CLI command's console and file output. The malformed input line is synthetic."""

import pytest

from tests.brute_force import Graph, ReferencePartitioning
from tests.helpers import assert_same_rows, table
from tests.made_up_data import (
    CHAIN_TRIPLES,
    CHAIN_SCHEMA,
    to_ntriples,
    iri,
    link_triple,
)
from tripleshard.cli import main
from tripleshard.sources.ntriples import read_ntriples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and returns stdout with spaces removed."""
    (tmp_path / "instances.nt").write_text(to_ntriples(CHAIN_TRIPLES) + "<cut> <off\n")
    (tmp_path / "schema.nt").write_text(to_ntriples(CHAIN_SCHEMA))

    def run_command(command):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_partition_export_and_audit(spark, run, tmp_path):
    partition_cmd = "partition --mode balanced --dataset chain --base ~ --instances ~/instances.nt --schema ~/schema.nt"
    for invalid_cmd in ("", partition_cmd, f"{partition_cmd} -k 0"):
        with pytest.raises(SystemExit):
            run(invalid_cmd)
    assert f"|1|{iri('D')}|14|14|2|" in run(f"{partition_cmd} -k 2")

    run("export --store ~/chain/balanced/2 --output ~/text")
    placements = ReferencePartitioning(Graph(CHAIN_TRIPLES), CHAIN_SCHEMA, 2).place(
        "balanced"
    )
    assert_same_rows(
        read_ntriples(spark, f"{tmp_path}/text/partition_id=1"),
        [row[1:] for row in placements if row[0]],
    )

    audit_cmd = "audit --store ~/chain/balanced/2 --instances ~/instances.nt"
    assert "|partitions|1|14|14|0|0|" in run(audit_cmd)
    (tmp_path / "instances.nt").write_text(
        to_ntriples([*CHAIN_TRIPLES, link_triple("d1", "e2")])
    )
    with pytest.raises(SystemExit, match="differs"):
        run(audit_cmd)


def test_partition_with_user_supplied_fragments(spark, run, tmp_path):
    table(spark, CHAIN_TRIPLES).write.parquet(f"{tmp_path}/triples")
    fragments_df = table(
        spark,
        [(7, *link_triple("A", "A"))],
        "partition_id long, src string, p string, dst string",
    )
    fragments_df.write.parquet(f"{tmp_path}/plan")
    partition_cmd = "partition --fragments ~/plan --dataset chain --base ~ --instances ~/triples --format parquet"
    assert "|7|1|1|6|6|2|" in run(partition_cmd)
    with pytest.raises(SystemExit, match="take the place"):
        run(f"{partition_cmd} -k 2")


def test_validate(spark, run, tmp_path):
    assert "|too_few_fields|1|" in run(
        "validate --instances ~/instances.nt --output ~/checked"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/checked/triples"), CHAIN_TRIPLES)


def test_malformed_turtle_is_reported_by_validate_and_rejected_by_profile(
    spark, run, tmp_path
):
    assert "|stray_text|1|" in run(
        "validate --instances ~/instances.nt --format turtle --output ~/checked"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/checked/triples"), CHAIN_TRIPLES)
    profile_cmd = "profile --instances ~/instances.nt --schema ~/schema.nt --format turtle --output ~/out"
    with pytest.raises(
        ValueError, match=f"stray_text at .*instances.nt:{len(CHAIN_TRIPLES) + 1}"
    ):
        run(profile_cmd)
    (tmp_path / "instances.nt").write_text(to_ntriples(CHAIN_TRIPLES))
    assert f"|{iri('B')}|5|5|0.5|1.75|" in run(profile_cmd)


def test_profile(run):
    assert f"|{iri('B')}|5|5|0.5|1.75|" in run(
        "profile --instances ~/instances.nt --schema ~/schema.nt --output ~/out"
    )


def test_query(spark, run, odd_dir, odd, tmp_path):
    assert "|cls|n_instances|" in run(f"query class_counts --data {odd_dir}")
    run(f"query class_counts --data {odd_dir} --output ~/counts")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/counts"), odd.class_counts())
    run(f"query class_index_io --data {odd_dir} --keep ~/kept")
    assert any(tmp_path.glob("kept/class_index/*.csv"))
    with pytest.raises(SystemExit, match="nothing to keep"):
        run(f"query class_counts --data {odd_dir} --keep ~/kept")
