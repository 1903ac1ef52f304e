"""SuperMinHash signatures of many sets at once.

Each element visits the signature's slots in its own random order; on its
``j``-th visit it offers ``j`` plus a random fraction, and a slot keeps its
smallest offer.  The visits of one element are a permutation, so its offers
are spread over all slots, which lowers the estimate's variance against
independent hashes.  Offers only grow with ``j``: once every slot of a set
holds less than ``j + 1``, no later visit can change it and the set is done.
"""

from __future__ import annotations

import numpy as np

from barworks.llm.text_arrays import mix

_STEP = np.uint64(0xD1342543DE82EF95)


def signatures(doc: np.ndarray, element: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    """(n_docs, slots) signature values; a set without elements has ``inf`` throughout."""
    best = np.full(n_docs * slots, np.inf)
    order = None
    state = element
    for visit in range(slots):
        if not len(doc):
            break
        state = mix(state + _STEP)
        target = visit + (state >> np.uint64(40)).astype(np.int64) % (slots - visit)
        if visit == 0:
            slot, picked = target, target
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint16), (len(doc), 1))
                rows = np.arange(len(doc))
                order[rows, picked] = 0
            rows = np.arange(len(doc))
            slot = order[rows, target].astype(np.int64)
            order[rows, target] = order[:, visit]
        fraction = (mix(state ^ _STEP) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
        np.minimum.at(best, doc * slots + slot, visit + fraction)
        open_docs = best.reshape(n_docs, slots).max(axis=1) >= visit + 1
        go_on = open_docs[doc]
        if not go_on.all():
            doc, state, picked = doc[go_on], state[go_on], picked[go_on]
            if order is not None:
                order = order[go_on]
    return best.reshape(n_docs, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots, different in every band."""
    n, slots = signature.shape
    bands = np.ascontiguousarray(signature).view(np.uint64).reshape(n, slots // rows, rows)
    key = np.tile(np.arange(slots // rows, dtype=np.uint64), (n, 1))
    for k in range(rows):
        key = mix(key * _STEP + bands[:, :, k])
    return key
