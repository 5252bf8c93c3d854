"""Tests for reading ahead on a worker's input while its output is blocked."""

import time
from functools import partial
from itertools import count
from threading import Event

import pytest

from redtag.llm.workers import run_with_read_ahead

double_values = partial(map, lambda x: 2 * x)


def test_no_read_ahead_when_results_are_consumed_promptly():
    inputs = count()
    results = run_with_read_ahead(double_values, inputs, patience=60)
    assert [next(results) for _ in range(5)] == [0, 2, 4, 6, 8]
    results.close()
    assert next(inputs) == 5
    assert list(run_with_read_ahead(double_values, [])) == []


def test_read_ahead_prevents_deadlock_when_output_blocks_on_input():
    read_events = [Event() for _ in range(4)]

    def generate_inputs():
        for i, event in enumerate(read_events):
            event.set()
            yield i

    results = run_with_read_ahead(double_values, generate_inputs(), patience=0.001)
    consumed = []
    for next_read_event in read_events[1:]:
        consumed.append(next(results))
        assert next_read_event.wait(30)
    assert [*consumed, *results] == [0, 2, 4, 6]


def test_read_ahead_buffer_stays_small_with_slow_consumer():
    inputs = count()
    results = run_with_read_ahead(double_values, inputs, patience=0.001)
    next(results)
    time.sleep(0.3)
    results.close()
    assert next(inputs) < 16


def test_read_ahead_error_propagates_to_consumer():
    failed = Event()

    def generate_inputs():
        yield 1
        failed.set()
        raise ConnectionResetError

    results = run_with_read_ahead(double_values, generate_inputs(), patience=0.001)
    assert next(results) == 2 and failed.wait(30)
    with pytest.raises(ConnectionResetError):
        next(results)
