"""Test that the order load runs independent steps concurrently to keep the cluster busy."""

from threading import Barrier

from tests.builders import item, order
from tests.support import rows
from trayline.facts import orders, timings
from trayline.plans.orders import load_order_facts


def test_document_parsing_and_session_merge_run_concurrently(
    make_feeds, warehouse, monkeypatch
):
    barrier = Barrier(2, timeout=120)

    def wrap_with_barrier(step):
        def wrapper(*args):
            barrier.wait()
            return step(*args)

        return wrapper

    monkeypatch.setattr(
        orders, "order_headers", wrap_with_barrier(orders.order_headers)
    )
    monkeypatch.setattr(
        timings, "load_session_pages", wrap_with_barrier(timings.load_session_pages)
    )
    load_order_facts(
        warehouse, make_feeds(order_docs=[order("a", orderitems=[item("1")])])
    )
    assert rows(orders.read_placed_orders(warehouse), "transactionheaderid") == ["a"]
