"""The contact REST API as a Spark data source.

Each request path (a collection page) is one input partition, fetched on an executor,
so a listing of many pages is downloaded in parallel. Rows have the shape of
``contact_pages`` (path, page number, arrival time, HTTP status, body text); the landing
jobs validate and unwrap them, so an HTTP error is recorded, not raised, while a
path that gets no answer at all fails the task and Spark retries it.

A response is good if its status is 200 and its body is one JSON object whose ``value`` is an
array. Until a path has a good response it is requested again, up to ``attempts`` times; its row
holds the last response and how many there were. Paths don't hold each other up.

Authentication uses the OAuth2 client-credentials grant. The client secret and the
token travel only inside option values and request headers; nothing is logged, and
Spark redacts option values whose names contain ``secret`` or ``token`` in plans.

Options:
    paths           JSON list of request paths, in page order (required)
    base_url        prefix of every path (``http`` transport)
    transport       ``http`` (default) or ``files``: recorded responses in ``folder``
    folder          for ``files``: one file per response, named ``{page_no}.json`` (status 200) or
                    ``{page_no}.{status}.json``; the nth request for a page gets the nth by name
    token_url, client_id, client_secret, scope, resource   client-credentials grant (``http``)
    auth_scheme     prefix of the token in the Authorization header (default ``Bearer``)
    timeout         seconds per request (default 30)
    attempts        most requests for one path (default 5)
    wait            seconds before the second request, doubled before each further one (default 1)
    pages_per_partition   pages fetched by one task (default 1)
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "fetch_id bigint, request_path string, page_no int, fetched_at timestamp, status_code int, body string, "
    "attempts int, is_good boolean"
)

Response = tuple[int, str]


class PagePartition(InputPartition):
    def __init__(self, first_page: int, paths: list[str]):
        super().__init__(first_page)
        self.first_page = first_page
        self.paths = paths


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _unique_members(pairs: list) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a member occurs twice")
    return members


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def is_good(status: int, body: str) -> bool:
    """Whether a response can be landed; the same test as :func:`contactflow.operators.pages.parse_pages`."""
    if status != 200:
        return False
    try:
        page = json.loads(body, object_pairs_hook=_unique_members, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False
    return isinstance(page, dict) and isinstance(page.get("value"), list)


def first_good(responses: Iterator[Response]) -> tuple[int, int | None, str | None, bool]:
    """``(attempts, status, body, is_good)`` of the first good response, else of the last one.

    ``responses`` is read lazily: each step is a request, and none is made after a good response.
    """
    attempts, status, body = 0, None, None
    for status, body in responses:
        attempts += 1
        if is_good(status, body):
            return attempts, status, body, True
    return attempts, status, body, False


def send_http(request: urllib.request.Request, timeout: float) -> Response:
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


class ApiClient:
    """Authorised requests to the API. ``send`` carries one request out and returns status and body."""

    def __init__(self, options: dict, send: Callable[[urllib.request.Request, float], Response] = send_http):
        self.options = options
        self.send = send
        self.timeout = float(options.get("timeout", 30))
        self.attempts = int(options.get("attempts", 5))
        self.wait = float(options.get("wait", 1))
        self._token = None

    def token(self) -> str:
        if self._token is None:
            o = self.options
            form = {"grant_type": "client_credentials", "client_id": o["client_id"], "client_secret": o["client_secret"]}
            form |= {name: o[name] for name in ("scope", "resource") if o.get(name)}
            request = urllib.request.Request(o["token_url"], data=urllib.parse.urlencode(form).encode())
            status, body = self.send(request, self.timeout)
            if status != 200:
                raise PermissionError(f"the token request was answered with status {status}")
            self._token = json.loads(body)["access_token"]
        return self._token

    def get(self, path: str) -> Response:
        header = f"{self.options.get('auth_scheme', 'Bearer')} {self.token()}".strip()
        request = urllib.request.Request(self.options.get("base_url", "") + path, headers={"Authorization": header})
        status, body = self.send(request, self.timeout)
        if status == 401:
            self._token = None
        return status, body

    def responses(self, path: str, attempts: int | None = None) -> Iterator[Response]:
        """Up to ``attempts`` responses to requests for ``path``, made one by one as they are asked for.

        A request that gets no answer counts as made. If none gets one, the last error is raised, so that
        Spark tries the whole task again.
        """
        answered, failure = False, None
        for made in range(attempts or self.attempts):
            if made and self.wait:
                time.sleep(self.wait * 2 ** (made - 1))
            try:
                response = self.get(path)
            except PermissionError:
                raise
            except OSError as error:
                failure = error
                continue
            answered = True
            yield response
        if failure and not answered:
            raise failure


def recorded_responses(folder: str, page_no: int) -> Iterator[Response]:
    """Recorded responses of one page, in the order of their file names."""
    names = sorted(name for name in os.listdir(folder) if name.split(".")[0] == str(page_no))
    if not names:
        raise FileNotFoundError(f"no recorded response for page {page_no}")
    for name in names:
        status = next((int(part) for part in name.split(".")[1:] if part.isdigit() and len(part) == 3), 200)
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            yield status, fh.read()


class ContactApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.paths = json.loads(self.options["paths"])
        self.per_partition = int(self.options.get("pages_per_partition", 1))

    def partitions(self):
        n = self.per_partition
        return [PagePartition(i + 1, self.paths[i : i + n]) for i in range(0, len(self.paths), n)]

    def read(self, partition: PagePartition):
        files = self.options.get("transport", "http") == "files"
        client = None if files else ApiClient(self.options)
        run = int(self.options.get("run_number", 0))
        for page_no, path in enumerate(partition.paths, partition.first_page):
            responses = recorded_responses(self.options["folder"], page_no) if files else client.responses(path)
            attempts, status, body, good = first_good(responses)
            yield ((run << 32) + page_no, path, page_no, _now(), status, body, attempts, good)


class ContactApiDataSource(DataSource):
    """``spark.read.format("contact_api")``: pages of the contact collection as rows."""

    @classmethod
    def name(cls) -> str:
        return "contact_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ContactApiReader:
        return ContactApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(ContactApiDataSource)
