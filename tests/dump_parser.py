"""A plain-Python reading of dump insert lines, used as a brute-force check.

It walks each line character by character, the slow and obvious way, so the
Spark decoder can be compared with an independent implementation.
"""

ESCAPES = {"0": "\x00", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a", "b": "\b"}


class Bad(Exception):
    pass


def parse_values(line: str):
    """Tuples of an ``INSERT INTO `t` VALUES ...;`` line as lists of values (None for NULL)."""
    head = "INSERT INTO `"
    if not line.startswith(head):
        raise Bad("not an insert")
    end_name = line.index("`", len(head))
    rest = line[end_name + 1:]
    if not rest.startswith(" VALUES ") or not rest.endswith(";"):
        raise Bad("layout")
    body = rest[len(" VALUES "):-1]
    i, tuples = 0, []
    while True:
        if i >= len(body) or body[i] != "(":
            raise Bad("tuple start")
        i += 1
        fields = []
        while True:
            if i < len(body) and body[i] == "'":
                i += 1
                out = []
                while True:
                    if i >= len(body):
                        raise Bad("unclosed quote")
                    c = body[i]
                    if c == "\\":
                        if i + 1 >= len(body):
                            raise Bad("dangling escape")
                        out.append(ESCAPES.get(body[i + 1], body[i + 1]))
                        i += 2
                    elif c == "'":
                        i += 1
                        break
                    else:
                        out.append(c)
                        i += 1
                fields.append(("s", "".join(out)))
            else:
                j = i
                while j < len(body) and body[j] not in ",)":
                    j += 1
                token = body[i:j]
                if token == "NULL":
                    fields.append(("n", None))
                elif token and all(ch in "0123456789.-+eE" for ch in token):
                    fields.append(("d", token))
                else:
                    raise Bad("bad bare value")
                i = j
            if i >= len(body):
                raise Bad("cut off")
            if body[i] == ",":
                i += 1
                continue
            if body[i] == ")":
                i += 1
                break
            raise Bad("separator")
        tuples.append(fields)
        if i == len(body):
            return tuples
        if body[i] != ",":
            raise Bad("between tuples")
        i += 1
