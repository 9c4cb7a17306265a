"""Approximate substring matching with Myers' bit-parallel algorithm (JACM 1999)."""


class Pattern:
    """A non-empty string preprocessed for searching. Python integers serve as arbitrary-length bit vectors."""

    def __init__(self, text: str):
        self._length = len(text)
        self._places: dict[str, int] = {}
        for position, character in enumerate(text):
            self._places[character] = self._places.get(character, 0) | 1 << position

    def closest_end(self, text: str) -> tuple[int, int]:
        """Return the minimum edit distance to any substring of the text, and the end offset of the first best match.

        Each column of the distance matrix is encoded as two bit vectors, marking vertical deltas of +1 and -1.
        """
        char_masks = self._places
        full_mask = (1 << self._length) - 1
        last_row_bit = 1 << self._length - 1
        vertical_pos, vertical_neg = full_mask, 0
        distance = min_distance = self._length
        best_end = 0
        for end, character in enumerate(text, 1):
            match_mask = char_masks.get(character, 0)
            diagonal_zero = (
                ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
                | match_mask
                | vertical_neg
            )
            horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
            horizontal_neg = vertical_pos & diagonal_zero
            if horizontal_pos & last_row_bit:
                distance += 1
            elif horizontal_neg & last_row_bit:
                distance -= 1
                if distance < min_distance:
                    min_distance, best_end = distance, end
            horizontal_pos <<= 1
            vertical_pos = (
                horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
            ) & full_mask
            vertical_neg = horizontal_pos & diagonal_zero & full_mask
        return min_distance, best_end


def closest_substring(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of the text that best matches the pattern."""
    distance, end = Pattern(pattern).closest_end(text)
    _, length = Pattern(pattern[::-1]).closest_end(text[:end][::-1])
    return distance, end - length, end
