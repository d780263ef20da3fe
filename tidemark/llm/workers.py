"""Python workers need this package; a session sends it to them once."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tidemark.llm.storage import create_folder, new_file, open_output, qualified
from tidemark.sources.tables import checkpoint_root

_sent: set[str] = set()


def provide_package(spark: SparkSession) -> None:
    """Ship the package from shared storage, so that it need not be installed on every machine."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(__file__).resolve().parent.parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(str(source.relative_to(package.parent)), source.read_bytes())
    folder = qualified(spark, f"{checkpoint_root(spark)}/tidemark/code")
    create_folder(folder)
    file = new_file(folder, ".zip")
    with open_output(file) as out:
        out.write(packed.getvalue())
    context.addPyFile(file)
    _sent.add(context.applicationId)
