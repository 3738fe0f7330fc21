from revisory.cli import main

raise SystemExit(main())
