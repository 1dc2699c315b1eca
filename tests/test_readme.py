"""Tests that the README example runs and that all jobs and queries are documented."""

import re
from pathlib import Path

from spark_explain.catalog import discover_queries

README = Path(__file__).parents[1] / "README.md"


def test_readme_example_runs(spark, data_dir, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    exec(example, {"data_dir": data_dir})
    assert "mean_abs_phi" in capsys.readouterr().out


def test_every_job_is_listed():
    jobs = [
        name
        for name, query in discover_queries().items()
        if ".jobs." in query.__module__
    ]
    assert jobs and all(f"`{name}`" in README.read_text() for name in jobs)


def test_every_query_is_documented():
    query_docs = (README.parent / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(
        discover_queries()
    )
