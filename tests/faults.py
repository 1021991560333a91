"""Fault injection that fails each of a job's filesystem or catalog calls in turn."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallystar.sinks.publish import PublishError
from tallystar.sources.files import Location

READ_CALLS = [
    (Location, name) for name in ("exists", "has", "names", "read", "files_and_bytes")
]
WRITE_CALLS = [
    (Location, name) for name in ("make_folder", "write", "move_to", "claim", "remove")
]
WRITE_CALLS.append((DataFrameWriter, "parquet"))
CATALOG_WRITE_CALLS = [(DataFrameWriter, "saveAsTable"), (SparkSession, "sql")]

Calls = Sequence[tuple[type, str]]


def inject_each_fault(
    job: Callable[[], object],
    lasting: bool,
    read_calls: Calls = READ_CALLS,
    write_calls: Calls = WRITE_CALLS,
) -> Iterator[None]:
    """Run ``job`` repeatedly, injecting a fault one step later each time, and yield after each run.

    A write can fail before or after it takes effect. If ``lasting`` is set, all subsequent calls
    also fail, simulating a process crash with no cleanup. The final run completes without a fault.
    """
    for fault_step in count():
        step_counter = count()

        def maybe_fail() -> None:
            step = next(step_counter)
            if step == fault_step or lasting and step > fault_step:
                raise InterruptedError("a fault made up for the test")

        def with_fault_injection(func: Callable, is_write: bool) -> Callable:
            def wrapper(*args, **kwargs):
                maybe_fail()
                result = func(*args, **kwargs)
                if is_write:
                    maybe_fail()
                return result

            return wrapper

        with pytest.MonkeyPatch.context() as patch, suppress(
            InterruptedError, PublishError
        ):
            for cls, name in (*read_calls, *write_calls):
                patch.setattr(
                    cls,
                    name,
                    with_fault_injection(
                        getattr(cls, name), (cls, name) in write_calls
                    ),
                )
            job()
        yield
        if next(step_counter) <= fault_step:
            return
