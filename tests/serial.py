"""Reference implementations of the order-dependent jobs, applying statements sequentially.

Each function takes the tables as lists of dictionaries and returns the job's rows as tuples.
"""

from collections import Counter, defaultdict

WRITE_ACTIONS = ("INSERT", "UPDATE", "DELETE")


def filter_and_sort_requests(requests, *actions):
    deduplicated = {request["request_no"]: request for request in requests}
    ordered = [deduplicated[request_no] for request_no in sorted(deduplicated)]
    return [
        request for request in ordered if not actions or request["action"] in actions
    ]


def _get_name_error(name):
    if not name:
        return "null_value"
    return "too_long" if len(name.encode()) > 20 else None


class Registry:
    """In-memory copy of the stored tables, keyed by id and updated one request at a time."""

    def __init__(self, tables):
        self.students = {
            row["id"]: (row["name"], row["group_id"]) for row in tables["students"]
        }
        self.groups = {
            row["id"]: (row["name"], row["c_val"]) for row in tables["study_groups"]
        }
        self.log = []
        self.next = {
            name: max((row[name] for row in tables["id_sequences"]), default=1)
            for name in ("next_student_id", "next_group_id")
        }

    def _ids(self, request, sequence):
        """Return the request's target id and the id its row would have afterwards."""
        key = request["id"]
        if request["action"] != "INSERT":
            return key, key if request["new_id"] is None else request["new_id"]
        if key is None:
            key = self.next[sequence]
            self.next[sequence] += 1
        return key, key

    def group_request(self, request):
        """Apply a group request and return the target id, resulting id and status."""
        key, new_key = self._ids(request, "next_group_id")
        return key, new_key, self._change_group(request, key, new_key)

    def _change_group(self, request, key, new_key):
        name = request["name"]
        is_insert = request["action"] == "INSERT"
        if not is_insert and key not in self.groups:
            return "not_found"
        if request["action"] == "DELETE":
            del self.groups[key]
            return "applied"
        counter = request["c_val"] if is_insert and request["c_val_given"] else 0
        if error := "null_value" if counter is None else _get_name_error(name):
            return error
        if counter != 0:
            return "nonzero_counter"
        if new_key in self.groups and (is_insert or new_key != key):
            return "duplicate_id"
        lower_name = name.lower()
        if any(
            row[0].lower() == lower_name and other_key != key
            for other_key, row in self.groups.items()
        ):
            return "duplicate_name"
        self.groups[new_key] = (name, 0 if is_insert else self.groups.pop(key)[1])
        return "applied"

    def student_request(self, request):
        """Apply a student request and return the target id and status."""
        key, new_key = self._ids(request, "next_student_id")
        return key, self._change_student(request, key, new_key)

    def _change_student(self, request, key, new_key):
        name = request["name"]
        group_id = request["group_id"]
        is_insert = request["action"] == "INSERT"
        if not is_insert and key not in self.students:
            return "not_found"
        if request["action"] == "DELETE":
            self.log.append(("DELETE", None, key, *self.students.pop(key)))
            return "applied"
        if error := "null_value" if group_id is None else _get_name_error(name):
            return error
        if group_id not in self.groups:
            return "missing_group"
        if new_key in self.students and (is_insert or new_key != key):
            return "duplicate_id"
        self.students.pop(key, None)
        self.students[new_key] = (name, group_id)
        self.log.append(
            (request["action"], new_key, None if is_insert else key, name, group_id)
        )
        return "applied"

    def regroup(self, predicate, group_id):
        """Move matching students to ``group_id``, or delete them if None. Return the match count."""
        keys = [key for key, row in self.students.items() if predicate(*row)]
        for key in sorted(keys):
            name, old_group_id = self.students[key]
            if group_id is None:
                self.log.append(("DELETE", None, key, *self.students.pop(key)))
            elif group_id != old_group_id:
                self.students[key] = (name, group_id)
                self.log.append(("UPDATE", key, key, name, group_id))
        return len(keys)

    def count(self, group_id, delta):
        if group_id in self.groups:
            name, counter = self.groups[group_id]
            self.groups[group_id] = (name, counter + delta)

    def sizes(self):
        return Counter(group_id for _, group_id in self.students.values())


def flatten_table(table):
    return [(key, *row) for key, row in table.items()]


def load_groups(tables):
    errors_by_status = {
        "nonzero_counter": (-20002, "c_val must be 0 upon insertion"),
        "duplicate_id": (-20001, "group_id must be unique"),
        "duplicate_name": (-20001, "group_name must be unique"),
    }
    registry = Registry(tables)
    for request in filter_and_sort_requests(tables["group_requests"], "INSERT"):
        key, _, status = registry.group_request(request)
        row = key, request["name"], request["c_val"] if request["c_val_given"] else 0
        output_status = "accepted" if status == "applied" else status
        yield request["request_no"], *row, output_status, *errors_by_status.get(
            status, (None, None)
        )


def stream_load_groups(tables):
    return [row[:4] for row in load_groups(tables) if row[4] == "accepted"]


def load_groups_then_students(tables):
    registry = Registry(tables)
    existing_ids = set(registry.groups)
    initial_sizes = registry.sizes()
    for request in filter_and_sort_requests(tables["group_requests"], "INSERT"):
        registry.group_request(request)
    for request in filter_and_sort_requests(tables["student_requests"], "INSERT"):
        registry.student_request(request)
    insert_counts = registry.sizes() - initial_sizes
    for key, name, counter in flatten_table(registry.groups):
        yield key, name, counter + insert_counts[
            key
        ], key not in existing_ids, insert_counts[key]


def apply_group_requests(tables):
    registry = Registry(tables)
    for request in filter_and_sort_requests(tables["group_requests"], *WRITE_ACTIONS):
        registry.group_request(request)
    return flatten_table(registry.groups)


def apply_student_requests(tables):
    registry = Registry(tables)
    for request in filter_and_sort_requests(tables["student_requests"], *WRITE_ACTIONS):
        registry.student_request(request)
    return flatten_table(registry.students)


def stream_apply_student_requests(tables):
    registry = Registry(tables)
    for request in filter_and_sort_requests(tables["student_requests"], *WRITE_ACTIONS):
        yield request["request_no"], request["action"], *registry.student_request(
            request
        )


def _apply_session_request(registry, table, request):
    """Apply a request and return the target id, status and number of students affected."""
    action = request["action"]
    name = request["name"]
    group_id = request.get("group_id")
    if table == "student_requests" and action == "MOVE":
        if group_id not in registry.groups:
            return None, "missing_group", 0
        return (
            None,
            "applied",
            registry.regroup(
                lambda student_name, _: name and student_name == name, group_id
            ),
        )
    if action not in WRITE_ACTIONS:
        return request["id"], "skipped", 0
    if table == "student_requests":
        key, status = registry.student_request(request)
        return key, status, int(status == "applied")
    key, new_key, status = registry.group_request(request)
    if status == "applied" and action == "DELETE":
        return (
            key,
            status,
            registry.regroup(lambda _, student_group_id: student_group_id == key, None),
        )
    if status == "applied" and new_key != key:
        registry.regroup(lambda _, student_group_id: student_group_id == key, new_key)
    return key, status, 0


def simulate_session(tables):
    """Run a full session and return the final registry and each request's outcome."""
    registry = Registry(tables)
    requests = {
        (request["request_no"], table): request
        for table in ("group_requests", "student_requests")
        for request in tables[table]
    }
    outcomes = [
        (
            table,
            request_no,
            request["action"],
            *_apply_session_request(registry, table, request),
        )
        for (request_no, table), request in sorted(requests.items())
    ]
    return registry, outcomes


def run_registry_session(tables):
    return simulate_session(tables)[1]


def replay(tables, until=None):
    """Replay the log with constraint checks.

    Return the students table and, for each entry, ``(entry, status, row count before the entry)``.
    """
    group_ids = {row["id"] for row in tables["study_groups"]}
    students, outcomes = {}, []
    for entry in sorted(
        tables["students_log"], key=lambda e: (e["action_date"], e["id"])
    ):
        if until and entry["action_date"] > until:
            break
        action = entry["action"]
        new_id = entry["new_student_id"]
        old_id = None if action == "INSERT" else entry["old_student_id"]
        status = "applied"
        if action not in WRITE_ACTIONS:
            status = "ignored"
        elif action != "INSERT" and old_id not in students:
            status = "no_match"
        elif action != "DELETE":
            if new_id is None:
                status = "null_id"
            elif entry["group_id"] not in group_ids:
                status = "missing_group"
            elif new_id != old_id and new_id in students:
                status = "duplicate_id"
        outcomes.append((entry, status, len(students)))
        if status == "applied":
            students.pop(old_id, None)
            if action != "DELETE":
                students[new_id] = (entry["student_name"], entry["group_id"])
    return students, outcomes


def replay_log_outcomes(tables):
    return [(entry["id"], status) for entry, status, _ in replay(tables)[1]]


def restore_first_conflict(tables, until=None):
    return [
        (entry["id"], entry["action_date"], entry["new_student_id"], status, row_count)
        for entry, status, row_count in replay(tables, until)[1]
        if status in ("null_id", "missing_group", "duplicate_id")
    ][:1]


def restore_students(tables, until):
    if restore_first_conflict(tables, until):
        return [(*row.values(), False) for row in tables["students"]]
    return [(*row, True) for row in flatten_table(replay(tables, until)[0])]


def restore_until_conflict(tables):
    conflicts = [
        (timestamp, key) for key, timestamp, *_ in restore_first_conflict(tables)
    ]
    log = [
        e
        for e in tables["students_log"]
        if not conflicts or (e["action_date"], e["id"]) < conflicts[0]
    ]
    return flatten_table(replay(tables | {"students_log": log})[0])


def _union_students_and_groups(students, groups, change_tags):
    for key, name, group_id in flatten_table(students):
        yield "students", key, name, group_id, None, change_tags.get(("students", key))
    for key, name, counter in flatten_table(groups):
        yield "study_groups", key, name, None, counter, change_tags.get(
            ("study_groups", key)
        )


def tidy_names_and_small_groups(tables):
    registry, change_tags = Registry(tables), {}
    students = registry.students
    groups = registry.groups

    def update_students(statement_no, updates):
        if not any(
            _get_name_error(name) or group_id not in groups
            for name, group_id in updates.values()
        ):
            for key, row in updates.items():
                registry.count(students[key][1], -1)
                registry.count(row[1], 1)
                students[key], change_tags["students", key] = row, statement_no

    def rename_groups(statement_no, new_names):
        name_counts = Counter(
            new_names.get(key, name).lower() for key, name, _ in flatten_table(groups)
        )
        if not any(
            _get_name_error(name) or name_counts[name.lower()] > 1
            for name in new_names.values()
        ):
            for key, name in new_names.items():
                groups[key], change_tags["study_groups", key] = (
                    name,
                    groups[key][1],
                ), statement_no

    def build_name_suffix_updates():
        return {
            k: (f"{n} Updated", g)
            for k, n, g in flatten_table(students)
            if len(n.encode()) <= 12
        }

    update_students(1, build_name_suffix_updates())
    min_group_id = min(groups, default=None)
    large_group_ids = {key for key, _, size in flatten_table(groups) if size >= 3}
    update_students(
        2,
        {
            k: (n, min_group_id)
            for k, n, group_id in flatten_table(students)
            if group_id not in large_group_ids
        },
    )
    update_students(3, build_name_suffix_updates())
    rename_groups(
        4,
        {
            key: name.rstrip(" ")
            for key, name, _ in flatten_table(groups)
            if name.endswith(" ")
        },
    )
    rename_groups(
        5, {key: f"#{key}" for key, _, counter in flatten_table(groups) if counter == 0}
    )
    return _union_students_and_groups(students, groups, change_tags)


def purge_unlisted_students(tables):
    registry = Registry(tables)
    roster_ids = {row["id"] for row in tables["student_roster"]}
    change_tags = {
        ("students", key): 1 for key in registry.students if key not in roster_ids
    }
    for _, key in change_tags:
        registry.count(registry.students[key][1], -1)
    change_tags |= {
        ("study_groups", key): 2
        for key, _, size in flatten_table(registry.groups)
        if size <= 0
    }
    for key, _, group_id in flatten_table(registry.students):
        if ("study_groups", group_id) in change_tags:
            change_tags.setdefault(("students", key), 2)
    return _union_students_and_groups(registry.students, registry.groups, change_tags)


def replay_without_validation(tables, time_filter=lambda timestamp: True):
    """Replay the log without constraint checks while ``time_filter`` holds.

    Return the current ``(surrogate_key, row)`` for each id and the history of all row versions.
    """
    current, history = {}, []
    for entry in sorted(
        tables["students_log"], key=lambda e: (e["action_date"], e["id"])
    ):
        action = entry["action"]
        surrogate_key = entry["id"]
        if not time_filter(entry["action_date"]):
            break
        if action in ("UPDATE", "DELETE") and entry["old_student_id"] in current:
            surrogate_key, _ = current.pop(entry["old_student_id"])
        if action in ("INSERT", "UPDATE") and entry["new_student_id"] is not None:
            row = entry["student_name"], entry["group_id"]
            current[entry["new_student_id"]] = surrogate_key, row
            history.append((surrogate_key, entry["action_date"], row))
    return current, history


def repair_registry(tables):
    registry, min_id_by_name = Registry(tables), {}
    canonical_ids = {
        key: min_id_by_name.setdefault(n.lower(), key)
        for key, n, _ in sorted(flatten_table(registry.groups))
    }
    registry.students = {
        k: (n, canonical_ids[g])
        for k, n, g in flatten_table(registry.students)
        if g in canonical_ids
    }
    sizes, change_tags = registry.sizes(), {}
    groups = {
        key: (registry.groups[key][0], sizes[key]) for key in min_id_by_name.values()
    }
    replayed = {
        key: row for key, (_, row) in replay_without_validation(tables)[0].items()
    }
    for key in replayed.keys() | registry.students.keys():
        old = replayed.get(key)
        new = registry.students.get(key)
        if old != new:
            change_tags["students", key] = (
                "UPDATE" if old and new else "DELETE" if old else "INSERT"
            )
    return _union_students_and_groups(
        dict.fromkeys(replayed, (None, None)) | registry.students, groups, change_tags
    )


def revert_mass_update(tables, moment):
    registry = Registry(tables)
    later_versions = defaultdict(list)
    before = dict(
        replay_without_validation(tables, lambda timestamp: timestamp < moment)[
            0
        ].values()
    )
    after = dict(
        replay_without_validation(tables, lambda timestamp: timestamp <= moment)[
            0
        ].values()
    )
    current, history = replay_without_validation(tables)
    for surrogate_key, timestamp, row in history:
        later_versions[surrogate_key] += [row] * (timestamp > moment)
    for key, (surrogate_key, _) in current.items():
        old, new, stored = (
            before.get(surrogate_key),
            after.get(surrogate_key),
            registry.students.get(key),
        )
        if not (old and stored) or old == new:
            continue
        name, group_id = (
            (
                old[i]
                if all(
                    row[i] == new[i] for row in [stored, *later_versions[surrogate_key]]
                )
                else stored[i]
            )
            for i in (0, 1)
        )
        if (name, group_id) == stored:
            yield key, *stored, "superseded"
        elif _get_name_error(name) or group_id not in registry.groups:
            yield key, *stored, "refused"
        else:
            yield key, name, group_id, "reverted"
