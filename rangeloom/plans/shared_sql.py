"""Shared DuckDB SQL expressions and CTEs for parsing the input tables.

Queries built from these define the expected results as simply as possible. They are not optimized
for scale and share no code with the Spark plans.
"""

TAB = "chr(9)"
WHITE_SPACE = r"[ \t\v\f]"


def before(text: str, separator: str) -> str:
    """Return SQL for the substring before the first separator."""
    return f"split_part(coalesce({text}, ''), {separator}, 1)"


def after(text: str, separator: str) -> str:
    """Return SQL for the substring after the first separator."""
    return f"if(contains({text}, {separator}), {text}[instr({text}, {separator}) + 1:], '')"


def integer(text: str) -> str:
    """Return SQL that parses text as a 64-bit integer, or null if invalid."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"


def parse_dotted_address_sql(text: str) -> str:
    """Return SQL that converts a dotted-decimal IPv4 address to an integer, or null if invalid."""
    octets = [
        f"try_cast(split_part({text}, '.', {index}) AS BIGINT)"
        for index in (1, 2, 3, 4)
    ]
    number = " + ".join(
        f"{octet} * {256 ** (3 - index)}" for index, octet in enumerate(octets)
    )
    is_dotted = rf"regexp_full_match({text}, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')"
    return f"if({is_dotted} AND greatest({', '.join(octets)}) <= 255, {number}, NULL)"


def address(text: str) -> str:
    """Return SQL that converts a hex or dotted IPv4 address to an integer, or null if invalid."""
    is_hex = f"regexp_full_match({text}, '[0-9a-fA-F]{{7,8}}')"
    return f"if({is_hex}, try_cast('0x' || {text} AS BIGINT), {parse_dotted_address_sql(text)})"


def dotted(number: str) -> str:
    """Return SQL that formats an integer address in dotted-decimal notation."""
    return " || '.' || ".join(
        f"({number} // {256**power} % 256)" for power in (3, 2, 1, 0)
    )


def slice_number_sql(number: str) -> str:
    """Return SQL that assigns an address to one of ten equal-width slices."""
    return f"least(greatest({number} - 1, 0) // 429496729, 9)::INT"


def quality_status_sql(n_total: str, n_valid: str) -> str:
    """Return SQL for a load's data quality status, using a 90% validity threshold."""
    threshold_status = f"if({n_valid} * 10 >= {n_total} * 9, 'degraded', 'failed')"
    return f"if({n_valid} = {n_total}, 'clean', {threshold_status})"


LINE_KEY = before("line", TAB)
LINE_VALUE = after("line", TAB)


def parsed_lines_sql(table: str) -> str:
    """Return a subquery that parses each line of a table in every supported format."""
    client = before("line", "' '")
    rest = after("line", "' '")
    return f"""(
        SELECT *,
            if(len(parts) = 2, {address("parts[1]")}, NULL) AS pair_begin,
            if(len(parts) = 2, {address("parts[2]")}, NULL) AS pair_end,
            if(regexp_full_match(rec_key, '[0-9a-fA-F]{{8}};'), {address("rec_key[:8]")}, NULL)
                AS point,
            if(regexp_full_match(rec_key, '[0-9a-fA-F]{{8}}(:[0-9a-fA-F]{{8}}){{3}}'),
                [try_cast('0x' || part AS BIGINT) FOR part IN parts], NULL) AS fragment,
            if(contains(line, ' '), {address("client_text")}, NULL) AS client,
            coalesce(contains(line, ' ') AND length(client_text) BETWEEN 7 AND 15, false)
                AS looks_like_log
        FROM (
            SELECT *, {LINE_KEY} AS rec_key, {LINE_VALUE} AS rec_value,
                string_split(rec_key, ':') AS parts, {client} AS client_text, {rest} AS rest
            FROM {table}
        )
    )"""


def valid_ranges_sql(table: str, *columns: str) -> str:
    """Return a subquery that selects the valid ranges from a table."""
    extra_columns = "".join(f", {column}" for column in columns)
    return f"""(
        SELECT pair_begin AS range_begin, pair_end AS range_end, rec_value AS network{extra_columns}
        FROM {parsed_lines_sql(table)}
        WHERE pair_begin <= pair_end
    )"""


RANGES = (
    f"ranges AS MATERIALIZED {valid_ranges_sql('range_lines', 'line_id AS range_id')}"
)

REQUESTS = f"""requests AS MATERIALIZED (
    SELECT line_id, web_server, received_at, line, client AS address, rest
    FROM {parsed_lines_sql("access_log")}
    WHERE client IS NOT NULL
)"""

TIMED_REQUESTS = r"""timed AS (
    SELECT *, clock - to_minutes(if(stamp[22] = '-', -1, 1)
        * (try_cast(stamp[23:24] AS INT) * 60 + try_cast(stamp[25:26] AS INT))) AS request_time
    FROM (
        SELECT *, regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) AS stamp,
            try_strptime(stamp[:20], '%d/%b/%Y:%H:%M:%S') AS clock
        FROM requests
    )
    WHERE strftime(clock, '%d/%b/%Y:%H:%M:%S') = stamp[:20]
        AND year(clock) BETWEEN 1970 AND 2999
        AND regexp_full_match(stamp[21:], ' [+-](0[0-9]|1[0-4])[0-5][0-9]')
)"""

MEMBERSHIPS = """memberships AS (
    SELECT DISTINCT address, network
    FROM (SELECT DISTINCT address FROM requests)
    JOIN ranges ON address BETWEEN range_begin AND range_end
)"""

UPDATED_RANGES = f"""updated AS (
    FROM (
        SELECT range_begin, range_end, network, NULL::INT AS edition FROM ranges
        UNION ALL FROM {valid_ranges_sql("range_updates", "edition")}
    )
    QUALIFY rank() OVER (PARTITION BY range_begin, range_end ORDER BY edition DESC NULLS LAST) = 1
)"""

RECORDS = f"""records AS (
    SELECT *, {LINE_KEY} AS rec_key, {LINE_VALUE} AS rec_value, {integer("rec_key")} AS number
    FROM text_records
)"""

PAIR_LINES = f"""pair_lines AS (
    SELECT *, {integer(LINE_KEY)} AS rec_key, {integer(LINE_VALUE)} AS rec_value,
        rec_key IS NOT NULL AND rec_value IS NOT NULL AS is_good
    FROM number_pairs
)"""

BUCKET_COLUMNS = """
    min(rec_key) AS first_key, count(*) AS n,
    min(rec_value) AS min_value, max(rec_value) AS max_value,
    (sum(rec_value) // count(*))::BIGINT AS mean_value
"""
