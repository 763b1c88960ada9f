"""Tests that the README code examples run."""

import os
import re
from pathlib import Path

from seriesloom import llm


def test_readme_examples_run(spark, data_root, tmp_path):
    dirs = {
        "data_dir": data_root / "sf0.001",
        "output_dir": tmp_path,
        "tokenizer_dir": os.environ["TOKENIZER_DIR"],
    }
    namespace = {"spark": spark, **dirs}
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert {len(row.ids) for row in namespace["sequences"].collect()} == {4 * 1024}
