"""Tests for the command-line interface."""

import pytest

from pricemill.cli import main
from pricemill.jobs import JOBS
from tests import builders as make
from tests.support import values


def run(site, *arguments):
    main(["run", *arguments, "--data", str(site.data_dir), "--out", str(site.out_dir)])


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(JOBS)
    assert all(summary.endswith(".") for summary in summaries.values())


def test_run_prints_and_saves_result(site, capsys):
    run(site.land(drug_names=make.names("a (b)")), "drug_slugs", "--save")
    assert "a-b" in capsys.readouterr().out
    assert values(site.table("results/drug_slugs"), "slug") == ["a-b"]


def test_run_passes_options_to_job(site):
    site.land(index_pages=[make.index_page(1, "a")])
    run(
        site,
        "harvest_full_catalog",
        "--phase=names",
        f"--location=names={site.out_dir}/listed",
    )
    assert values(site.table("listed"), "drug_name") == ["a"]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nothing"], "there is no job nothing"),
        (["drug_slugs", "--refresh"], "drug_slugs does not take --refresh"),
        (["harvest_full_catalog", "--location", "names"], "TABLE=PATH"),
        (["drug_slugs"], "table drug_names is missing"),
    ],
)
def test_invalid_invocation_exits_with_error_message(site, capsys, arguments, message):
    with pytest.raises(SystemExit):
        run(site, *arguments)
    assert message in capsys.readouterr().err
