"""The standard normal quantile function in plain arithmetic, for columns and for arrays."""

from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column

# The rational functions of algorithm AS 241 (Wichura, 1988), accurate to about 16 digits. Each row holds the
# coefficients of the numerator and the denominator for one power, the highest first.
CENTRAL_COEFFICIENTS = (
    (2.5090809287301226727e3, 5.2264952788528545610e3),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (3.3871328727963666080e0, 1.0),
)
NEAR_TAIL_COEFFICIENTS = (
    (7.7454501427834140764e-4, 1.0507500716444168432e-9),
    (2.2723844989269184583e-2, 5.4759380849953449460e-4),
    (2.4178072517745061177e-1, 1.5198666563616457197e-2),
    (1.2704582524523683826e0, 1.4810397642748007459e-1),
    (3.6478483247632046050e0, 6.8976733498510000455e-1),
    (5.7694972214606914055e0, 1.6763848301838038494e0),
    (4.6303378461565452959e0, 2.0531916266377588219e0),
    (1.4234371107496835773e0, 1.0),
)
FAR_TAIL_COEFFICIENTS = (
    (2.0103343992922881327e-7, 2.0442631033899397856e-15),
    (2.7115555687434875782e-5, 1.4215117583164458887e-7),
    (1.2426609473880784386e-3, 1.8463183175100546818e-5),
    (2.6532189526576123093e-2, 7.8686913114561329059e-4),
    (2.9656057182850489123e-1, 1.4875361290850614853e-2),
    (1.7848265399172913358e0, 1.3692988092273580531e-1),
    (5.4637849111641143699e0, 5.9983220655588793769e-1),
    (6.6579046435011037772e0, 1.0),
)
CENTRE_REACH = 0.425
NEAR_ORIGIN = 1.6
FAR_ORIGIN = 5.0


def normal_quantile(probability: ColumnLike) -> Column:
    """The quantile at a probability strictly between 0 and 1; null at any other."""
    probability = as_column(probability)
    offset = probability - 0.5
    depth = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    centre, near, far = _evaluate_branches(offset, depth)
    tail = F.signum(offset) * F.when(depth <= FAR_ORIGIN, near).otherwise(far)
    return F.when(F.abs(offset) <= CENTRE_REACH, centre).otherwise(tail)


def normal_quantiles(probabilities: np.ndarray) -> np.ndarray:
    """:func:`normal_quantile` for an array."""
    offset = probabilities - 0.5
    depth = np.sqrt(-np.log(np.minimum(probabilities, 1 - probabilities)))
    centre, near, far = _evaluate_branches(offset, depth)
    return np.where(
        np.abs(offset) <= CENTRE_REACH,
        centre,
        np.sign(offset) * np.where(depth <= FAR_ORIGIN, near, far),
    )


def _evaluate_branches[Number: (Column, np.ndarray)](
    offset: Number, depth: Number
) -> tuple[Number, Number, Number]:
    def ratio(coefficients: tuple, at: Number) -> Number:
        numerator, denominator = (
            reduce(lambda total, term: total * at + term, part)
            for part in zip(*coefficients)
        )
        return numerator / denominator

    centre = offset * ratio(CENTRAL_COEFFICIENTS, CENTRE_REACH**2 - offset * offset)
    return (
        centre,
        ratio(NEAR_TAIL_COEFFICIENTS, depth - NEAR_ORIGIN),
        ratio(FAR_TAIL_COEFFICIENTS, depth - FAR_ORIGIN),
    )
