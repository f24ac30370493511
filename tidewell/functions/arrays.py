"""Column expressions for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark doesn't recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Spark cannot inline it into later filters or functions."""
    return F.explode(F.array(value))


def empty_if_null(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def last_n(values: Column, n: int) -> Column:
    """Return the last ``n`` elements, or all if there are fewer."""
    return F.reverse(F.slice(F.reverse(values), 1, n))


def total(values: Column | str) -> Column:
    """Return the sum of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return F.array_position(values, F.array_max(values)) - 1


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def collect_in_order(value: Column | str, order: Column | str) -> Column:
    """Aggregate a group of bounded size into an array sorted by ``order``, including nulls."""
    pairs = F.named_struct(F.lit("order"), order, F.lit("value"), value)
    return F.sort_array(F.collect_list(pairs))["value"]


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays, or 0 if both are empty."""
    similarity = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(similarity, F.lit(0.0))


def _map_runs(
    items: Column,
    is_end: Callable[[Column, Column], Column],
    func: Callable[..., Column],
) -> Column:
    """Split an array after each item where ``is_end(item, index)``, and map each run to ``func(start, length)``."""

    def apply_to_runs(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(starts, ends, lambda start, end: func(start, end - start))

    return let(
        F.array_compact(
            F.transform(items, lambda item, i: F.when(is_end(item, i), i + 1))
        ),
        apply_to_runs,
    )


def term_counts(tokens: Column | str) -> Column:
    """Return the distinct tokens in sorted order as structs of ``term`` and ``term_count``."""
    return let(
        F.sort_array(tokens),
        lambda sorted_tokens: _map_runs(
            sorted_tokens,
            lambda token, i: ~token.eqNullSafe(F.get(sorted_tokens, i + 1)),
            lambda start, length: F.struct(
                sorted_tokens[start].alias("term"), length.alias("term_count")
            ),
        ),
    )


def split_at(tokens: Column | str, separator: str) -> Column:
    """Split a token array on ``separator``, dropping empty subarrays."""
    parts = let(
        F.array_append(tokens, separator),
        lambda items: _map_runs(
            items,
            lambda item, _: item == separator,
            lambda start, length: F.slice(items, start + 1, length - 1),
        ),
    )
    return F.filter(parts, lambda part: F.size(part) > 0)


def word_ngrams(tokens: Column | str, min_n: int, max_n: int) -> Column:
    """Return all space-joined n-grams of ``min_n`` to ``max_n`` tokens, shortest first."""

    def build_ngrams(items: Column, n: int) -> Column:
        starts = F.slice(items, 1, F.greatest(F.size(items) - (n - 1), F.lit(0)))
        return F.transform(
            starts, lambda _, i: F.array_join(F.slice(items, i + 1, n), " ")
        )

    return let(
        tokens,
        lambda items: F.concat(
            *(build_ngrams(items, n) for n in range(min_n, max_n + 1))
        ),
    )


def distinct_by_first_field(structs: Column, field: str) -> Column:
    """Deduplicate structs by their first ``field``; sorting avoids the quadratic cost of ``array_distinct``."""
    return let(
        F.sort_array(structs),
        lambda items: F.filter(
            items, lambda item, i: ~item[field].eqNullSafe(F.get(items, i - 1)[field])
        ),
    )
