"""Explicit feature maps whose dot products reproduce a kernel, reducing a kernel classifier to a linear one.

A map computes ``terms`` from input points. The model is linear in these terms, and its L2 penalty applies to its
weights on the ``features``, which are the terms expressed in an orthonormal basis.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np

from barloom.models.kernels import Kernel

# Limits the dimension of the Hessian in Newton's method. Enough for all cubic monomials of up to 22 inputs.
MAX_MONOMIALS = 2048


@dataclass(frozen=True, eq=False)
class PolynomialMap:
    """Exact feature map for the kernel (dot product) ** degree: all monomials of that degree, scaled by ``factors``.

    Inputs are rotated onto their principal ``axes``, which preserves dot products. Correlated inputs, such as prices,
    then produce a few large monomials and many negligible ones.
    """

    degree: int
    axes: np.ndarray
    factors: np.ndarray

    @classmethod
    def along(cls, axes: np.ndarray, degree: int) -> PolynomialMap:
        """Build the map for inputs projected onto the columns of an orthogonal matrix."""
        powers = (
            Counter(indices).values()
            for indices in combinations_with_replacement(range(len(axes)), degree)
        )
        multinomial_coefs = [
            math.factorial(degree) / math.prod(map(math.factorial, exponents))
            for exponents in powers
        ]
        return cls(degree, axes, np.sqrt(multinomial_coefs))

    @property
    def basis(self) -> np.ndarray:
        """The axes that ``restore_feature_map`` needs to reproduce the same terms."""
        return self.axes

    def terms(self, points: np.ndarray) -> np.ndarray:
        """Compute the scaled monomials, one row per point.

        Each degree is built by multiplying each input by the previous degree's monomials that contain no earlier input.
        """
        inputs = self.axes.T @ points.T
        monomials = np.ones((1, len(points)))
        starts = np.zeros(len(inputs), int)
        for _ in range(self.degree):
            sizes = len(monomials) - starts
            prev_monomials = monomials
            monomials = np.empty((sizes.sum(), len(points)))
            ends = np.cumsum(sizes)
            for values, start, block in zip(
                inputs, starts, np.split(monomials, ends[:-1])
            ):
                np.multiply(values, prev_monomials[start:], out=block)
            starts = ends - sizes
        monomials *= self.factors[:, None]
        return monomials.T

    def features(self, points: np.ndarray) -> np.ndarray:
        """Compute the features, which equal the terms for this map."""
        return self.terms(points)

    def of_terms(self, terms: np.ndarray) -> np.ndarray:
        """Convert terms, or a sum of terms, to features."""
        return terms

    def term_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert feature weights to term weights."""
        return weights


@dataclass(frozen=True, eq=False)
class NystroemMap:
    """Nystroem approximation of any kernel: similarities to landmark rows, decorrelated by the ``whitening`` matrix."""

    kernel: Kernel
    basis: np.ndarray
    whitening: np.ndarray | None = None

    def terms(self, points: np.ndarray) -> np.ndarray:
        """Compute kernel similarities to the landmarks, one row per point."""
        return self.kernel.similarities(points, self.basis)

    def features(self, points: np.ndarray) -> np.ndarray:
        """Compute the whitened features, one row per point."""
        return self.of_terms(self.terms(points))

    def of_terms(self, terms: np.ndarray) -> np.ndarray:
        """Convert terms, or a sum of terms, to features."""
        return terms @ self.whitening

    def term_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert feature weights to term weights."""
        return self.whitening @ weights


type FeatureMap = PolynomialMap | NystroemMap


def has_exact_map(kernel: Kernel, n_inputs: int) -> bool:
    """Return whether the kernel is linear, or polynomial with few enough monomials to expand explicitly."""
    n_monomials = math.comb(n_inputs + kernel.degree - 1, kernel.degree)
    return kernel.gamma is None and (kernel.degree == 1 or n_monomials <= MAX_MONOMIALS)


def build_feature_map(kernel: Kernel, sample: np.ndarray, rank: int) -> FeatureMap:
    """Build an exact map if possible, otherwise a Nystroem map of the given ``rank`` using sample rows as landmarks."""
    if not has_exact_map(kernel, sample.shape[1]):
        landmark_rows, whitening = kernel.whitening(sample, rank)
        return NystroemMap(kernel, sample[landmark_rows], whitening)
    axes = (
        np.linalg.eigh(sample.T @ sample).eigenvectors
        if kernel.degree > 1
        else np.eye(sample.shape[1])
    )
    return PolynomialMap.along(axes, kernel.degree)


def restore_feature_map(kernel: Kernel, basis: np.ndarray, exact: bool) -> FeatureMap:
    """Rebuild a feature map from its saved ``basis`` so that it computes the same terms as the original."""
    return (
        PolynomialMap.along(basis, kernel.degree)
        if exact
        else NystroemMap(kernel, basis)
    )
