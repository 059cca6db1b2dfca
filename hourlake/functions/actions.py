"""Column expressions and predicates for ingested actions, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An action can match several types at once. One that matches none is a plain page view.
ACTION_TYPES = ("search", "click", "order", "payment")

_ID_ENTRY = r"(?:\A|,) *+(\d{1,9}+) *+(?=,|\z)"


def action_time() -> Column:
    """Return the device-reported event time in epoch milliseconds."""
    return F.col("action_time_ms")


def has_time() -> Column:
    """Check that the event time is non-null and non-negative, excluding the bad-time sentinel."""
    return action_time() >= 0


def happened_between(start_ms: int, end_ms: int) -> Column:
    """Check whether the event time is in the half-open range ``[start_ms, end_ms)``."""
    return (action_time() >= start_ms) & (action_time() < end_ms)


def has_user() -> Column:
    """Check whether the action has a signed-in user."""
    return F.col("user_id") >= 0


def has_page() -> Column:
    """Check whether the action has a valid page id."""
    return F.col("page_id") >= 0


def has_session() -> Column:
    """Check that the session id is neither null nor empty."""
    return F.col("session_id") != ""


def in_session_timeline() -> Column:
    """Check whether the action can be ordered by event time within a session."""
    return has_session() & has_time()


def user_id_or_null() -> Column:
    """Return the user id, or null for anonymous actions."""
    return F.when(has_user(), F.col("user_id"))


def session_id_or_null() -> Column:
    """Return the session id, or null if it is empty."""
    return F.when(has_session(), F.col("session_id"))


def is_search() -> Column:
    """Check whether the action has a search keyword, even an empty one."""
    return F.col("search_keyword").isNotNull()


def is_click() -> Column:
    """Check whether a product was clicked."""
    return F.col("click_product_id") >= 0


def is_order() -> Column:
    """Check whether the action has a list of ordered products, even an empty one."""
    return F.col("order_product_ids").isNotNull()


def is_payment() -> Column:
    """Check whether the action has a list of paid products, even an empty one."""
    return F.col("pay_product_ids").isNotNull()


def action_type_predicates() -> dict[str, Column]:
    """Map each of ``ACTION_TYPES`` to its predicate."""
    return dict(
        zip(
            ACTION_TYPES,
            (is_search(), is_click(), is_order(), is_payment()),
            strict=True,
        )
    )


def action_type_counts() -> list[Column]:
    """Return a count aggregate per action type, such as ``search_count`` and ``click_count``."""
    return [
        F.count_if(predicate).alias(f"{name}_count")
        for name, predicate in action_type_predicates().items()
    ]


def mentioned_ids(id_list: Column) -> Column:
    """Extract ids from a comma-separated list, keeping duplicates. Null input returns null.

    A valid id has one to nine digits, ignoring surrounding spaces. Entries such as ``12.0`` and
    ``-1`` are skipped.
    """
    return F.regexp_extract_all(id_list, F.lit(_ID_ENTRY), 1).cast("array<bigint>")


def parse_id_list(id_list: Column) -> Column:
    """Parse a comma-separated list into an array of distinct ids."""
    return F.array_distinct(mentioned_ids(id_list))


def to_id_array(id_column: Column) -> Column:
    """Wrap an id in an array matching the output of ``parse_id_list``. Negative ids return null."""
    return F.when(id_column >= 0, F.array(id_column.cast("bigint")))


def folded_keyword(keyword: Column) -> Column:
    """Normalize a search keyword by lowercasing, trimming and collapsing whitespace."""
    return F.lower(F.trim(F.regexp_replace(keyword, r"\s+", " ")))
