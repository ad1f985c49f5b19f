"""Test that the package's classes can be unpickled on executors that do not have it installed."""

import importlib
import inspect
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import flagstone

UNPICKLE_SCRIPT = (
    "import pickle, sys; sys.modules['flagstone'] = None; pickle.load(sys.stdin.buffer)"
)


def test_all_classes_are_pickled_by_value():
    module_names = [
        module.name
        for module in pkgutil.walk_packages(flagstone.__path__, "flagstone.")
        if "__" not in module.name
    ]
    module_members = (
        inspect.getmembers(importlib.import_module(name), inspect.isclass)
        for name in module_names
    )
    classes = [
        member
        for members in module_members
        for _, member in members
        if member.__module__ in module_names
    ]
    result = subprocess.run(
        [sys.executable, "-c", UNPICKLE_SCRIPT],
        input=cloudpickle.dumps(classes),
        capture_output=True,
    )
    assert result.returncode == 0, result.stderr.decode()
