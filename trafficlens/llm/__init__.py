"""Operators for preparing text corpora: filters, near-duplicates, mixing, tokens, search, archives.

Every operator takes and returns DataFrames. Nothing else in the library
imports this subpackage.
"""

import os
import site
import sys
from importlib.machinery import PathFinder

from pyspark import cloudpickle

# Where Python workers can't import the library (it is neither installed nor on PYTHONPATH), they get functions by value.
_workers_path = [*os.environ.get("PYTHONPATH", "").split(os.pathsep), *site.getsitepackages()]
if PathFinder.find_spec(__name__.partition(".")[0], [p for p in _workers_path if p]) is None:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
