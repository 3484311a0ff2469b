"""Tails and quantiles against closed forms and printed tables."""

import math

import pytest

from kestrel.functions import distributions as d


@pytest.mark.parametrize("t", [0.0, 0.3, 1.0, 4.0, 50.0])
def test_student_tail_equals_its_closed_forms(t):
    assert d.t_sf_two_sided(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-9, abs=1e-12)
    assert d.t_sf_two_sided(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("x", [0.01, 1.0, 3.9, 4.1, 30.0, 400.0])
def test_chi_square_tail_equals_its_closed_forms(x):
    assert d.chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)
    assert d.chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-9)


def test_quantiles_of_printed_tables():
    assert d.t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert d.t_quantile(0.05, 30) == pytest.approx(-1.697261, abs=1e-6)
    assert d.t_quantile(0.975, 1e7) == pytest.approx(1.959964, abs=1e-5)


def test_a_fraction_that_never_settles_is_an_error(monkeypatch):
    monkeypatch.setattr(d.math, "isclose", lambda *a, **k: False)
    monkeypatch.setattr(d, "DEEPEST", 64)
    with pytest.raises(ArithmeticError):
        d.continued_fraction(lambda k: 1.0)
