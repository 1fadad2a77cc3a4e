"""Index parameters and the vote cutoff rule."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from fractions import Fraction


@dataclass(frozen=True)
class SketchParams:
    """Everything that fixes how a series becomes cells.

    sketch_size  number of random vectors (m)
    grid_dim     sketch values per grid (d); m / d grids
    cell_size    width of a grid cell (g), any positive number
    length       number of readings a usable series must have (n)
    seed         seed of the md5 rule that makes the projection matrix
    """

    sketch_size: int = 30
    grid_dim: int = 2
    cell_size: float = 2.0
    length: int = 256
    seed: int = 42

    def __post_init__(self):
        validate_params(self.sketch_size, self.grid_dim, self.cell_size, self.length)

    @property
    def num_grids(self) -> int:
        return self.sketch_size // self.grid_dim

    def with_(self, **kw) -> "SketchParams":
        d = asdict(self)
        d.update(kw)
        return SketchParams(**d)

    def compatible(self, other: "SketchParams") -> bool:
        """True when two indexes put every series in the same cells."""
        return (
            self.sketch_size == other.sketch_size
            and self.grid_dim == other.grid_dim
            and float(self.cell_size) == float(other.cell_size)
            and self.length == other.length
        )


def validate_params(sketch_size, grid_dim, cell_size, length=None) -> None:
    """Reject parameter sets before any Spark job runs."""
    if not isinstance(sketch_size, int) or sketch_size < 1:
        raise ValueError(f"sketch_size must be a positive integer, got {sketch_size!r}")
    if not isinstance(grid_dim, int) or grid_dim < 1:
        raise ValueError(f"grid_dim must be a positive integer, got {grid_dim!r}")
    if sketch_size % grid_dim != 0:
        raise ValueError(
            f"grid_dim {grid_dim} does not divide sketch_size {sketch_size}: "
            "the last group of sketch values would have no grid"
        )
    if not (float(cell_size) > 0.0) or float(cell_size) == float("inf"):
        raise ValueError(f"cell_size must be a positive finite number, got {cell_size!r}")
    if length is not None and (not isinstance(length, int) or length < 2):
        raise ValueError(f"length must be an integer of at least 2, got {length!r}")


def validate_search(threshold, k) -> None:
    if threshold is None or not (0.0 <= float(threshold) <= 1.0):
        raise ValueError(f"threshold must lie in 0 to 1, got {threshold!r}")
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")


def cutoff_for(threshold: float, num_grids: int) -> int:
    """Votes must be strictly above this number for a pair to be a candidate.

    The threshold is read as the exact decimal it was written as, so that
    0.58 of 50 grids gives 29 and not the 28 of binary floating point.
    """
    validate_search(threshold, 1)
    return int(Fraction(str(threshold)) * num_grids)


def thresholds(step: str = "0.1", end: str = "1.0") -> list[float]:
    """0.1, 0.2, ... up to and including ``end``, built from exact decimals."""
    s, e = Fraction(step), Fraction(end)
    out, t = [], s
    while t <= e:
        out.append(float(t))
        t += s
    return out
