"""Vectorized generation of a long seeded sequence of Poisson bootstrap counts.

The generator is WELL19937c (Panneton, L'Ecuyer and Matsumoto, 2006), seeded and read as in Apache Commons Math. It is
linear over GF(2), so it supports jump-ahead (Haramoto et al., 2008). This lets the sequence be split into substreams
(*lanes*) that advance together in array operations. The state has one column per lane: the pool of earlier words,
oldest first, followed by the head word.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import pairwise

import numpy as np

_DEGREE, _POOL = 19937, 623

# Every pool read lags by at least this many words, so the reads for this many steps can be batched.
_STRIDE = 64

# Number of uniform samples per segment. Lanes advance a segment at a time and overlap the next lane by one segment.
_SEGMENT_LENGTH = 512

# Maximum number of times lanes are halved. They are only split while that saves more steps than the jump costs.
_MAX_HALVINGS = 9


def poisson_draws(seed: int, n: int) -> np.ndarray:
    """Return the first ``n`` Poisson(1) draws, each counting consecutive uniforms whose product stays above 1 / e."""
    n_uniforms = 2 * n + 12 * math.isqrt(n) + _SEGMENT_LENGTH
    n_halvings = min((n_uniforms // _DEGREE).bit_length(), _MAX_HALVINGS)
    n_segments = math.ceil(n_uniforms / (_SEGMENT_LENGTH << n_halvings))
    end_mask = _find_draw_ends(
        _lanes(_init_state(seed), 2 * _SEGMENT_LENGTH * n_segments, n_halvings),
        n_segments + 1,
    )
    # A lane can start mid-draw, so take its first segment from the previous lane's overlap. Any uniform below 1 / e
    # ends a draw regardless of earlier values, which resynchronizes the lane.
    end_mask[1:, :_SEGMENT_LENGTH] = end_mask[:-1, -_SEGMENT_LENGTH:]
    counts, prev_end = [], -1
    for lane in end_mask[:, :-_SEGMENT_LENGTH]:
        end_indices = np.flatnonzero(lane)
        counts.append((np.diff(end_indices, prepend=prev_end) - 1).astype(np.uint8))
        prev_end = end_indices[-1] - len(lane)
    return np.concatenate(counts)[:n]


def _find_draw_ends(state: np.ndarray, n_segments: int) -> np.ndarray:
    """Return a per-lane mask of the uniform samples that end a draw by taking the running product below 1 / e."""
    end_mask = np.empty((state.shape[1], n_segments, _SEGMENT_LENGTH), bool)
    product = np.ones(state.shape[1])
    segment_mask = np.empty((_SEGMENT_LENGTH, len(product)), bool)
    threshold = np.array(math.exp(-1))
    for segment in range(n_segments):
        pool, heads = _advance(state, 2 * _SEGMENT_LENGTH)
        state = np.vstack([pool[-_POOL:], heads[-1]])
        words = heads[1:]
        words ^= words << 7 & 0xE46E1700
        words ^= words << 15 & 0x9B868000
        for uniform, is_end in zip(
            (words[::2] >> 6) * 2.0**-26 + (words[1::2] >> 6) * 2.0**-52, segment_mask
        ):
            product *= uniform
            np.maximum(product, np.less(product, threshold, out=is_end), out=product)
        end_mask[:, segment] = segment_mask.T
    return end_mask.reshape(len(product), -1)


def _init_state(seed: int) -> np.ndarray:
    words = [seed >> 32 & 0xFFFFFFFF, seed & 0xFFFFFFFF]
    for i in range(2, _POOL + 1):
        signed = (words[-2] ^ 2**31) - 2**31
        words.append((1812433253 * (signed ^ signed >> 30) + i) & 0xFFFFFFFF)
    return np.array(words[::-1], np.uint32)[:, None]


def _advance(state: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Run at least ``steps`` generator steps and return the pool and head with the new words appended to each."""
    steps += -steps % _STRIDE
    pool, heads = (np.empty((n + steps, state.shape[1]), np.uint32) for n in (_POOL, 1))
    pool[:_POOL], heads[0] = state[:-1], state[-1]
    shift_9, shift_21, shift_25 = (np.array(bits, np.uint32) for bits in (9, 21, 25))
    for start in range(0, steps, _STRIDE):
        lagged = (
            pool[start + _POOL - lag :][:_STRIDE] for lag in (0, 70, 179, 449, 622, 623)
        )
        new_words, lag_70, lag_179, lag_449, lag_622, lag_623 = lagged
        short_lag_mix = lag_70 ^ lag_70 >> 27
        long_lag_mix = lag_179 >> 9 ^ lag_449 ^ lag_449 >> 1
        head_block = heads[start : start + _STRIDE + 1]
        np.bitwise_xor(short_lag_mix, long_lag_mix, out=new_words)
        head_block[1:] = (
            lag_623 & 0x80000000
            ^ lag_622 & 0x7FFFFFFF
            ^ short_lag_mix << 9
            ^ long_lag_mix << 21
            ^ new_words >> 21
        )
        for head, next_head in pairwise(head_block):
            next_head ^= head << shift_9 ^ (head ^ head << shift_25) >> shift_21
        new_words ^= head_block[:-1] ^ head_block[:-1] << 25
    return pool, heads


def _lanes(state: np.ndarray, steps: int, n_doublings: int) -> np.ndarray:
    """Jump ahead to offsets 0, ``steps``, 2 * ``steps``, etc. Each new state XORs successors of an earlier lane."""
    modulus, jump_poly = _characteristic_polynomial(), 1
    for bit in f"{steps:b}":
        jump_poly = _polynomial_mod(_square_polynomial(jump_poly) << int(bit), modulus)
    for _ in range(n_doublings):
        (pool, heads), jumped_pool = _advance(state, _DEGREE), np.zeros_like(state[:-1])
        powers = [
            power for power, bit in enumerate(reversed(f"{jump_poly:b}")) if bit == "1"
        ]
        for power in powers:
            jumped_pool ^= pool[power : power + _POOL]
        state = np.hstack(
            [state, np.vstack([jumped_pool, np.bitwise_xor.reduce(heads[powers])])]
        )
        jump_poly = _polynomial_mod(_square_polynomial(jump_poly), modulus)
    return state


@cache
def _characteristic_polynomial() -> int:
    """Compute the generator's characteristic polynomial by Berlekamp-Massey, with one coefficient per integer bit."""
    _, heads = _advance(_init_state(0), 2 * _DEGREE)
    poly, prev_poly, length, window = 1, 1, 0, 0
    for step, bit in enumerate((heads[1:, 0] & 1).tolist()):
        window = window << 1 | bit
        prev_poly = prev_poly << 1
        if (poly & window).bit_count() & 1:
            poly ^= prev_poly
            if 2 * length <= step:
                prev_poly = poly ^ prev_poly
                length = step + 1 - length
    return int(f"{poly:0{length + 1}b}"[::-1], 2)


def _square_polynomial(polynomial: int) -> int:
    return int(f"{polynomial:b}", 4)


def _polynomial_mod(polynomial: int, modulus: int) -> int:
    while (shift := polynomial.bit_length() - modulus.bit_length()) >= 0:
        polynomial ^= modulus << shift
    return polynomial
