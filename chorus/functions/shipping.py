"""Ship Python task code to executors that do not have this package installed.

Functions handed to ``mapInPandas`` and friends are pickled by reference
to their module by default, which fails on executors without the
package. Modules that define such functions call ``ship_by_value`` so
that cloudpickle serialises their functions with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
