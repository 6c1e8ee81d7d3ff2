"""Limited-memory BFGS with a strong Wolfe line search, run on the driver.

Only vectors of the parameter count P live here (the iterate, the gradient
and ``memory`` correction pairs); every loss and gradient evaluation is a
distributed pass over the data supplied by the caller.  Follows Nocedal and
Wright, Numerical Optimization, algorithms 7.4 (two-loop recursion), 3.5 and
3.6 (line search and zoom with cubic interpolation).

Stop rule: ``max_iter`` accepted steps; or the loss dropped by at most
``tol * f0`` over the last ``window`` iterations (f0 the starting loss); or
the gradient norm fell to ``gtol``; or the line search found no acceptable
step, in which case the last accepted point is kept.  Every accepted step
satisfies sufficient decrease, so the loss history never rises.

``search`` is a generator that yields the next point to evaluate and is sent
its loss and gradient.  So one pass over the data can serve many searches at
once (``minimize_together``).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Hashable
from dataclasses import dataclass, field

import numpy as np

Evaluation = tuple[float, np.ndarray]
Objective = Callable[[np.ndarray], Evaluation]


@dataclass
class Result:
    x: np.ndarray
    f: float
    g: np.ndarray
    history: list[float] = field(default_factory=list)
    evaluations: int = 0
    reason: str = ""

    @property
    def iterations(self) -> int:
        return len(self.history) - 1


def _two_loop(g: np.ndarray, pairs: deque) -> np.ndarray:
    q = g.copy()
    alphas = []
    for s, y, rho in reversed(pairs):
        a = rho * float(s @ q)
        alphas.append(a)
        q -= a * y
    if pairs:
        s, y, _ = pairs[-1]
        q *= float(s @ y) / float(y @ y)
    for (s, y, rho), a in zip(pairs, reversed(alphas)):
        b = rho * float(y @ q)
        q += (a - b) * s
    return q


def _cubic_min(a: float, fa: float, da: float, b: float, fb: float, db: float) -> float | None:
    """Minimiser of the cubic through (a, fa, da) and (b, fb, db), if it exists."""
    d1 = da + db - 3.0 * (fa - fb) / (a - b)
    disc = d1 * d1 - da * db
    if disc < 0:
        return None
    d2 = np.sign(b - a) * np.sqrt(disc)
    denom = db - da + 2.0 * d2
    if denom == 0:
        return None
    return b - (b - a) * (db + d2 - d1) / denom


def line_search(x: np.ndarray, f0: float, g0: np.ndarray, d: np.ndarray, alpha: float,
                c1: float = 1e-4, c2: float = 0.9, max_steps: int = 20, max_zoom: int = 20):
    """Step along ``d`` meeting the strong Wolfe conditions.

    Yields the points to evaluate.  Returns (alpha, f, g, evaluations); alpha is
    None when no step decreasing the loss was found.
    """
    dphi0 = float(g0 @ d)
    evals = 0

    def phi(a):
        nonlocal evals
        evals += 1
        f, g = yield x + a * d
        return f, g, float(g @ d)

    def zoom(lo, f_lo, g_lo, d_lo, hi, f_hi, d_hi):
        for _ in range(max_zoom):
            width = hi - lo
            a = _cubic_min(lo, f_lo, d_lo, hi, f_hi, d_hi)
            lo_b, hi_b = min(lo, hi), max(lo, hi)
            margin = 0.1 * abs(width)
            if a is None or not np.isfinite(a) or a < lo_b + margin or a > hi_b - margin:
                a = lo + 0.5 * width
            f_a, g_a, d_a = yield from phi(a)
            if f_a > f0 + c1 * a * dphi0 or f_a >= f_lo:
                hi, f_hi, d_hi = a, f_a, d_a
            else:
                if abs(d_a) <= -c2 * dphi0:
                    return a, f_a, g_a
                if d_a * (hi - lo) >= 0:
                    hi, f_hi, d_hi = lo, f_lo, d_lo
                lo, f_lo, g_lo, d_lo = a, f_a, g_a, d_a
            if abs(hi - lo) < 1e-16:
                break
        # Keep the best point found if it satisfies sufficient decrease.
        if lo > 0 and g_lo is not None and f_lo <= f0 + c1 * lo * dphi0:
            return lo, f_lo, g_lo
        return None, None, None

    a_prev, f_prev, g_prev, d_prev = 0.0, f0, g0, dphi0
    for i in range(max_steps):
        f_a, g_a, d_a = yield from phi(alpha)
        if not np.isfinite(f_a):
            alpha = 0.5 * (a_prev + alpha)
            continue
        if f_a > f0 + c1 * alpha * dphi0 or (i > 0 and f_a >= f_prev):
            a, f, g = yield from zoom(a_prev, f_prev, g_prev if a_prev > 0 else None, d_prev, alpha, f_a, d_a)
            return a, f, g, evals
        if abs(d_a) <= -c2 * dphi0:
            return alpha, f_a, g_a, evals
        if d_a >= 0:
            a, f, g = yield from zoom(alpha, f_a, g_a, d_a, a_prev, f_prev, d_prev)
            return a, f, g, evals
        a_prev, f_prev, g_prev, d_prev = alpha, f_a, g_a, d_a
        alpha *= 2.0
    return a_prev if a_prev > 0 else None, f_prev, g_prev, evals


def search(x0: np.ndarray, max_iter: int = 100, tol: float = 1e-4, memory: int = 10, window: int = 10,
           gtol: float = 1e-8, callback: Callable[[int, float, np.ndarray], None] | None = None,
           ) -> Generator[np.ndarray, Evaluation, Result]:
    """Minimise from ``x0``: yields points, is sent their loss and gradient, returns the result.

    ``callback(iteration, loss, x)`` is called at the start and after every
    accepted step.
    """
    x = np.array(x0, dtype=np.float64)
    f, g = yield x
    res = Result(x, f, g, [f], 1)
    if callback:
        callback(0, f, x)
    pairs: deque = deque(maxlen=memory)
    f_start = abs(f)
    while res.iterations < max_iter:
        gnorm = float(np.linalg.norm(g))
        if gnorm <= gtol:
            res.reason = "gradient"
            break
        d = -_two_loop(g, pairs)
        if float(g @ d) >= 0:
            pairs.clear()
            d = -g
        alpha0 = 1.0 / float(np.linalg.norm(d)) if not pairs else 1.0
        alpha, f_new, g_new, evals = yield from line_search(x, f, g, d, alpha0)
        res.evaluations += evals
        if alpha is None or f_new is None or f_new > f:
            res.reason = "line search"
            break
        s = alpha * d
        y = g_new - g
        sy = float(s @ y)
        if sy > 1e-12 * float(y @ y):
            pairs.append((s, y, 1.0 / sy))
        x = x + s
        f, g = f_new, g_new
        res.history.append(f)
        if callback:
            callback(res.iterations, f, x)
        h = res.history
        if len(h) > window and h[-1 - window] - h[-1] <= tol * f_start:
            res.reason = "tolerance"
            break
    else:
        res.reason = "max iterations"
    if not res.reason:
        res.reason = "max iterations"
    res.x, res.f, res.g = x, f, g
    return res


def minimize_together(evaluate: Callable[[dict[Hashable, np.ndarray]], dict[Hashable, Evaluation]],
                      starts: dict[Hashable, np.ndarray], **settings) -> dict[Hashable, Result]:
    """Minimise several functions at once: ``evaluate`` gets the next point of each search that still runs."""
    searches = {key: search(x0, **settings) for key, x0 in starts.items()}
    points = {key: next(run) for key, run in searches.items()}
    results = {}
    while points:
        evaluations, points = evaluate(points), {}
        for key, evaluation in evaluations.items():
            try:
                points[key] = searches[key].send(evaluation)
            except StopIteration as end:
                results[key] = end.value
    return results


def minimize(fun: Objective, x0: np.ndarray, **settings) -> Result:
    """Minimise ``fun`` (returning loss and gradient) from ``x0``, with the settings of ``search``."""
    return minimize_together(lambda points: {0: fun(points[0])}, {0: x0}, **settings)[0]
