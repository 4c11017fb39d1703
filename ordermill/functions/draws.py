"""Column expressions for seeded random sampling.

Each value is a hash of the seed, a sample name and the row number. Unlike ``rand``, it is
deterministic across repartitioning and task retries. Samples with different names are independent.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate random values for rows identified by the BIGINT column ``row_number``."""

    seed: int
    row_number: Column

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        fraction = F.shiftrightunsigned(self._bits(name), 64 - _FRACTION_BITS)
        return (fraction + 0.5) / 2**_FRACTION_BITS

    def integer(self, name: str, values: range) -> Column:
        """Sample an integer uniformly from a range."""
        return F.pmod(self._bits(name), F.lit(len(values))) * values.step + values.start

    def choice(self, name: str, options: Sequence) -> Column:
        """Sample uniformly from ``options``, which may be literals or columns."""
        index = self.integer(name, range(len(options))).cast("int")
        return F.get(F.array(*map(F.lit, options)), index)

    def weighted(self, name: str, probabilities: Mapping) -> Column:
        """Sample a key with its given probability. The last key gets the remaining probability."""
        sample = self.uniform(name)
        bounds = list(accumulate(probabilities.values()))[:-1]
        index = sum(((sample >= bound).cast("int") for bound in bounds), F.lit(0))
        return F.get(F.lit(list(probabilities)), index)

    def normal(self, name: str, mean: Column | float, stddev: Column | float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{name} radius")))
        return radius * F.cos(math.tau * self.uniform(f"{name} angle")) * stddev + mean

    def poisson(self, name: str, mean: float) -> Column:
        """Sample from a Poisson distribution. Intended for small means."""
        counts = range(math.ceil(mean + 15 * math.sqrt(mean)) + 1)
        pmf = {
            count: math.exp(-mean) * mean**count / math.factorial(count)
            for count in counts
        }
        return self.weighted(name, pmf)

    def uuid(self, name: str) -> Column:
        """Generate a v4 UUID, unique per row because it embeds all 64 bits of a one-to-one hash."""
        unique_hex, filler_hex = (
            F.lower(F.lpad(F.hex(self._bits(f"{name} {half}")), 16, "0"))
            for half in (1, 2)
        )
        return F.concat_ws(
            "-",
            unique_hex.substr(1, 8),
            filler_hex.substr(1, 4),
            F.concat(F.lit("4"), filler_hex.substr(5, 3)),
            F.concat(self.choice(f"{name} variant", "89ab"), filler_hex.substr(8, 3)),
            F.concat(filler_hex.substr(11, 4), unique_hex.substr(9, 8)),
        )

    def _bits(self, name: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed} {name}"), self.row_number)
