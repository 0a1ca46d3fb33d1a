"""Helpers for composing and caching column expressions."""

import json
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, get, lit, transform


def bind(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it.

    Spark interprets the body and compiles the enclosing projection separately, split into many small methods.
    This also helps with rarely used branches of large expressions: under whole-stage code generation, a dozen
    such branches would produce a method too large for the JVM's JIT compiler.
    """
    return get(transform(array(value), lambda x: body(x)), 0)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal instead of one expression per element."""
    return from_json(
        lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), data_type
    )


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per SparkContext, so cached expressions are only reused within the same JVM.

    Every step in building an expression is a JVM call, and a stream would otherwise repeat thousands per batch.
    """
    cached_build = lru_cache(maxsize=256)(lambda spark_context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
