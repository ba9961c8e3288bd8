"""End-to-end CLI tests, from the initial load to the next monthly snapshot."""

import shlex

import pytest

from shelfmark.analyses import ANALYSES
from shelfmark.cli import main
from shelfmark.sources.registry import REGISTRY
from tests.builders import day, make_work, write_files

LOOKUPS = {f"{entity.name}/0.gz": [{"id": "X1"}] for entity in REGISTRY} | {
    "authors/0.gz": [{"id": "A1", "display_name": "Ada Salt", "updated_date": day(1)}],
    "topics/0.gz": [{"id": "T1", "field_id": "F1", "domain_id": "domains/1"}],
}
UNCHANGED_WORK = make_work(
    "W1", 2020, by=["A1"], topic="T1", title="Salt drift", updated_date=day(1)
)
FIRST_SNAPSHOT = LOOKUPS | {
    "works/0.gz": [UNCHANGED_WORK, make_work("W2", 2021, ["W1"], updated_date=day(1))]
}
# The last line simulates a truncated download.
SECOND_SNAPSHOT = LOOKUPS | {
    "funders/0.gz": [{"id": "X1", "display_name": "Renamed"}],
    "works/0.gz": [
        UNCHANGED_WORK,
        make_work("W3", 2022, ["W1"], fee=1),
        '{"id": "W4", "tit',
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    write_files(root / "second", SECOND_SNAPSHOT)
    assert (
        main(
            ["load", write_files(root / "first", FIRST_SNAPSHOT), str(root / "tables")]
        )
        == 0
    )
    return root


@pytest.fixture
def run(folder, tmp_path, capsys):
    def run_command(command, status=0):
        paths = {name: folder / name for name in ("first", "second", "tables")}
        arguments = [
            token.format(out=tmp_path, **paths) for token in shlex.split(command)
        ]
        assert main(arguments) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    ("command", "row"),
    [
        ("preflight {first}", "|works|true|true|1|0|1|"),
        ("status {tables}", "|work-types|SUCCEEDED|0m|true|"),
        ("resume {first} {tables}", "|works|SUCCEEDED|skipped|"),
        ("register {tables} --database again", "|works|2|2|"),
        ("sql {tables} 'SELECT * FROM works_citations' {out}", "|1|W2|2021|W1|"),
        ("analyse author-output-by-year {tables}", "|A1|2020|AdaSalt|1|0|"),
        ("search {tables} SALT --match any-case", "|W1|Saltdrift|2020|NULL|false|"),
        ("search {tables} 'Drift, marsh' --match ranked", "|1|W1|Saltdrift|"),
        ("year {tables} 2021", "|W2|"),
        ("audit {second}", "|works||3|1|0|1|0|2|"),
        ("fields {second}", "|works|topics[].id|string|1|1|"),
        ("drift {second} {tables}", "|works|fee|new|"),
        ("quarantine {second} {out}", "|works||0.gz|3|malformed|"),
        ("diff {second} {tables}", "|W2|removed|"),
        ("diff-entities {second} {tables}", "|funders|X1|changed|display_name|"),
        ("upsert {second} {tables} {out}", "|W3|inserted|"),
        ("update-citations {second} {tables} {out}", "|W3|W1|insert|"),
        ("compact {tables}/works {out}", "|2020|1|1|1|1|"),
        ("extract {tables} {out}", "|domains/1|1|0|1|0|0|"),
        ("cards {tables} {out}", "|W1|Saltdrift|2020|[AdaSalt]|"),
    ],
)
def test_command_prints_result(run, command, row):
    assert row in run(f"--show 99 {command}")


def test_saves_result_as_csv(run, tmp_path):
    run("--save {out} --csv analyse totals {tables}")
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        "works,authors\n2,1\n"
    ]


def test_builds_bridge_tables_from_upsert_output(run):
    run("upsert {second} {tables} {out}/merged")
    stdout = run("flatten {out}/bridges --works {out}/merged --database merged")
    assert "|works_citations|2|" in stdout


def test_refresh_does_not_require_existing_catalog(run):
    run("convert {first} {out}/db --entity works")
    assert "|works_citations|2022|1|" in run(
        "refresh {second} {out}/db --database next"
    )
    stdout = run(
        "sql {out}/db 'SELECT id FROM works WHERE fee = 1' {out}/result --database later"
    )
    assert "|1|W3|" in stdout


def test_merged_rows_and_manual_changes_are_visible_in_new_catalog(run):
    run("convert {first} {out}/db --entity works")
    assert "|works|inserted|1|" in run("merge {second} {out}/db --database one")
    run("add-year {out}/db 1999 {tables}/works/publication_year=2021 --database two")
    run("attach {out}/db people {tables}/authors --database three")
    statement = "SELECT id FROM people UNION SELECT id FROM works"
    statement += " WHERE fee = 1 OR publication_year = 1999"
    stdout = run(f"sql {{out}}/db '{statement}' {{out}}/result --database four")
    assert all(f"|{record_id}|" in stdout for record_id in ("W2", "W3", "A1"))


def test_stream_convert_preserves_extra_fields_from_pinned_schema(run):
    run("convert {second} {out}/db --entity works")
    run("stream-convert {second}/works {out}/streamed/works --pinned-root {out}/db")
    statement = "SELECT id FROM parquet.`{out}/streamed/works` WHERE fee = 1"
    assert "|W3|" in run(
        f"sql {{out}}/db '{statement}' {{out}}/result --database pinned"
    )


def test_streaming_commands_can_be_chained(run):
    run("stream-convert {first}/works {out}/works")
    run("stream-current {out}/works {out}/current")
    assert "Saltdrift" in run("current {out}/current")


def test_failures_return_nonzero_exit_status(run):
    assert run("preflight {out}", status=1) == ""
    stdout = run("convert {first} {out} --entity awards --entity missing", status=1)
    assert "|awards|SUCCEEDED|" in stdout and "|missing|FAILED|" in stdout


def test_help_describes_every_analysis(capsys):
    with pytest.raises(SystemExit):
        main(["analyse", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and job.__doc__ in stdout for name, job in ANALYSES.items()
    )
