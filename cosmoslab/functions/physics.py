"""Physical quantities derived from catalog and gas fields, as Column expressions.

Undefined results (0/0, log of a non-positive value, NaN inputs) are NULL
rather than NaN or an error, so they drop out of aggregates cleanly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cosmoslab.functions.units import HUBBLE, array_entry, as_col, finite, solar_mass

# Particle-type slots of per-type mass arrays.
GAS, DM, STARS, BLACK_HOLES = 0, 1, 4, 5

# Constants of the gas temperature formula: hydrogen mass fraction, proton
# mass [g], Boltzmann constant [erg/K], adiabatic index, and the factor taking
# internal energy from (km/s)^2 to (cm/s)^2.
X_H = 0.76
PROTON_MASS = 1.672622e-24
BOLTZMANN = 1.380650e-16
GAMMA = 5.0 / 3.0
UNIT_ENERGY_PER_MASS = 1e10


def stellar_mass_msun(mass_by_type: Column | str, h: float = HUBBLE) -> Column:
    """Stellar entry (index 4) of a per-type mass array, in solar masses."""
    return solar_mass(array_entry(mass_by_type, STARS), h)


def specific_sfr(sfr: Column | str, star_mass_msun: Column) -> Column:
    """SFR / stellar mass in 1/yr; NULL when the mass is 0 or an input is NULL or NaN."""
    sfr = as_col(sfr).cast("double")
    ok = finite(sfr) & finite(star_mass_msun) & (star_mass_msun != 0)
    return F.when(ok, sfr / star_mass_msun)


def gas_fraction(mass_by_type: Column | str) -> Column:
    """gas / (gas + stars) from a per-type mass array; NULL when undefined."""
    arr = as_col(mass_by_type)
    g, s = array_entry(arr, GAS), array_entry(arr, STARS)
    ok = arr.isNotNull() & (F.size(arr) >= 5) & finite(g) & finite(s) & ((g + s) != 0)
    return F.when(ok, g / (g + s))


def log_temperature(internal_energy: Column | str, electron_abundance: Column | str) -> Column:
    """Gas temperature as log10 kelvin.

    mu = 4 / (1 + 3 X_H + 4 X_H ne) * m_p and
    T = (gamma - 1) * u * 1e10 * mu / k_B. NULL when ``u`` or ``ne`` is NULL or
    NaN, or ``u <= 0``.
    """
    u = as_col(internal_energy).cast("double")
    ne = as_col(electron_abundance).cast("double")
    mu = F.lit(4.0) / (F.lit(1.0 + 3.0 * X_H) + F.lit(4.0 * X_H) * ne) * F.lit(PROTON_MASS)
    temp = u * F.lit(GAMMA - 1.0) * F.lit(UNIT_ENERGY_PER_MASS) * mu / F.lit(BOLTZMANN)
    ok = finite(u) & finite(ne) & (u > 0)
    return F.when(ok & (temp > 0), F.log10(temp))


def periodic_offset(d: Column, box: float) -> Column:
    """Wrap an offset into ``[-L/2, L/2)``: ``d - L * floor(d / L + 0.5)``."""
    L = F.lit(float(box))
    return d - L * F.floor(d / L + F.lit(0.5))
