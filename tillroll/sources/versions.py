"""Publishing a set of tables in one step.

A run writes its tables into a new folder. Only when all of them are stored does an empty marker file
name that folder as the latest version, and creating a file is atomic. So readers who ask for the
latest version see all tables of one run: those of the run before until the marker is there. Earlier
versions stay where they are for readers who still use them; removing them is up to the owner.
"""

import uuid

from pyspark.sql import SparkSession

from tillroll.sources.workspace import hadoop_path, join_path


def new_version(spark: SparkSession, root: str) -> str:
    """A folder for the tables of the next version."""
    return join_path(root, "versions", uuid.uuid4().hex[:12])


def _markers(spark: SparkSession, root: str) -> list[str]:
    fs, p = hadoop_path(spark, join_path(root, "published"))
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def publish_version(spark: SparkSession, root: str, folder: str) -> None:
    """Make a folder from :func:`new_version` the latest version."""
    before = _markers(spark, root)
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    fs, p = hadoop_path(spark, join_path(root, "published", f"{number:09d}-{folder.rsplit('/', 1)[-1]}"))
    fs.create(p, False).close()


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest published version, or None before the first."""
    markers = _markers(spark, root)
    return join_path(root, "versions", markers[-1].split("-")[1]) if markers else None
