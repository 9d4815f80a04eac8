"""Grouping genetic algorithm for packing lengths into as few bins of one capacity as it can."""

from __future__ import annotations

import random

Bins = list[list[int]]


def best_fit(order: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Put each item, in this order, into the fullest bin that has room, or into a new one."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit k is set if some bin has k left
    for b, items in enumerate(bins):
        left = capacity - sum(lengths[i] for i in items)
        room[left].append(b)
        free |= 1 << left
    for i in order:
        size = lengths[i]
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                free ^= 1 << left
            bins[b].append(i)
            left -= size
        else:
            b, left = len(bins), capacity - size
            bins.append([i])
        room[left].append(b)
        free |= 1 << left
    return bins


def cross(one: Bins, other: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """A child of `one` that takes over whole well-filled bins of `other`.

    Bins of `one` that share a document with these are taken apart, and the documents they displace
    go where they fit best, long ones first.
    """
    full = [b for b in other if sum(lengths[i] for i in b) >= capacity - 1]
    taken = [list(b) for b in full if rng.random() < 0.5]
    seen = {i for b in taken for i in b}
    loose, stay = [], taken
    for b in one:
        if seen.isdisjoint(b) and sum(lengths[i] for i in b) >= capacity - 1:
            stay.append(list(b))
        else:
            loose += [i for i in b if i not in seen]
    rng.shuffle(loose)
    loose.sort(key=lambda i: -lengths[i])
    return best_fit(loose, lengths, capacity, stay)


def evolve(lengths: list[int], capacity: int, guests: list[Bins], seed: int, generations: int, size: int = 4) -> Bins:
    """The best packing of one island after some generations; ends early at the lower bound."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    people = [g for g in guests if g]
    while len(people) < size:
        order = sorted(range(len(lengths)), key=lambda i, spread=len(people) * 8: -lengths[i] + rng.random() * spread)
        people.append(best_fit(order, lengths, capacity, []))
        if len(people[-1]) <= least:
            return people[-1]
    for _ in range(generations):
        people.sort(key=len)
        if len(people[0]) <= least:
            break
        child = cross(people[rng.randrange(2)], people[rng.randrange(1, size)], lengths, capacity, rng)
        if len(child) <= len(people[-1]):
            people[-1] = child
    return min(people, key=len)
